"""Check every table query against its reference SQL or a brute-force implementation."""

from __future__ import annotations

import re

import pytest

from tests import brute_force
from tests.hard_cases import (
    make_tables_with_dominant_row,
    make_tables_with_multiple_dominant_rows,
)
from tests.support import assert_matches_sql, open_tables, get_query_plan
from warpweft.analysis import queries as analysis
from warpweft.catalog import QUERIES, get_reference_sql
from warpweft.estimates import queries as estimates

QUERIES_WITH_SQL = [query for query in QUERIES.values() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [
    query for query in QUERIES.values() if not get_reference_sql(query)
]


def check_by_brute_force(query, outcome):
    check = getattr(brute_force, f"check_{query.__name__}")
    check(
        open_tables(outcome.data_dir),
        outcome.table.to_pandas(integer_object_nulls=True),
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_query_matches_brute_force(query, outcome):
    check_by_brute_force(query, outcome)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_query_matches_reference_sql(query, outcome):
    assert_matches_sql(outcome, get_reference_sql(query))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(outcome.frame)
    )


@pytest.mark.parametrize(
    "query", [analysis.column_cosine_neighbours, analysis.column_cooccurrence]
)
@pytest.mark.parametrize(
    "tables",
    [
        pytest.param(make_tables_with_dominant_row(s), id=s)
        for s in ("equal", "nearly equal", "taken back")
    ],
)
def test_excluding_dominant_row_from_self_join_preserves_results(query, outcome):
    assert_matches_sql(outcome, get_reference_sql(query))


@pytest.mark.parametrize(
    "query", [analysis.column_cosine_neighbours, analysis.column_cooccurrence]
)
@pytest.mark.parametrize(
    "tables",
    [
        pytest.param(make_tables_with_multiple_dominant_rows(overlap), id=overlap)
        for overlap in ("slight", "identical", "unrelated values")
    ],
)
def test_excluding_multiple_dominant_rows_from_self_join_preserves_results(
    query, outcome
):
    assert_matches_sql(outcome, get_reference_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_tables_return_empty_result(query, outcome):
    expected = [{"frobenius": 0.0}] if query is estimates.product_norm_estimate else []
    assert outcome.table.to_pylist() == expected
