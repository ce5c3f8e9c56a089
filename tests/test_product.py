"""Tests for the semantics of matrix multiplication and related operators."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.cases import PRODUCTS
from tests.odd_tables import write_rows
from tests.support import configured, from_numpy, matrix, rows, to_numpy
from warpweft import as_entries, multiply, sum_cells, transpose
from warpweft.operators.algebra import multiply_chain, power
from warpweft.operators.alignment import cogroup_operands
from warpweft.operators.dense import BLOCK_SCHEMA
from warpweft.operators.gram import dense_gram, exact_gram
from warpweft.operators.masked import multiply_at
from warpweft.operators.product import (
    count_terms,
    multiply_with_term_counts,
    product_terms,
)
from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import ENTRY_SCHEMA

ENTRIES = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(-9, 9)), max_size=25
)


@pytest.mark.parametrize("case", PRODUCTS)
def test_multiply_matches_known_results(spark, either_plan, case):
    left, right, expected = (matrix(spark, text) for text in PRODUCTS[case])
    assert repr(rows(multiply(left, right))) == repr(rows(expected))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    left=ENTRIES, right=ENTRIES, partitions=st.integers(1, 5), broadcast=st.booleans()
)
def test_multiply_matches_numpy_for_any_partitioning(
    spark, left, right, partitions, broadcast
):
    m, n = (matrix(spark, entries).repartition(partitions) for entries in (left, right))
    with configured(
        spark, "spark.sql.autoBroadcastJoinThreshold", "10MB" if broadcast else "-1"
    ):
        actual = rows(multiply(m, n))
    dense = to_numpy(m, (6, 6)) @ to_numpy(n, (6, 6))
    cells = sorted(
        {(i, j) for i, k, _ in left for right_k, j, _ in right if k == right_k}
    )
    assert actual == [(i, j, dense[i, j]) for i, j in cells]


def test_swapping_and_transposing_the_operands_transposes_the_product(spark):
    left, right, _ = (
        matrix(spark, text) for text in PRODUCTS["unmatched entries vanish"]
    )
    swapped = multiply(transpose(right), transpose(left))
    assert rows(swapped) == rows(transpose(multiply(left, right)))


def test_terms_are_counted_and_sum_to_the_product(spark):
    left, right, expected = (matrix(spark, text) for text in PRODUCTS["repeats add up"])
    assert product_terms(left, right).count() == count_terms(left, right) == 6
    assert rows(sum_cells(product_terms(left, right))) == rows(expected)


@pytest.mark.parametrize(
    ("single", "repeated"), [(1e300, 1e8), (1e8, 1e300), (1e-8, 1.7e308)]
)
def test_duplicates_near_overflow_cancel_under_either_plan(
    spark, either_plan, single, repeated
):
    right = matrix(
        spark, [(0, 0, sign * repeated) for sign in (1, -1, 1, -1)]
    ).coalesce(1)
    assert rows(multiply(matrix(spark, [(0, 0, single)]), right)) == [(0, 0, 0.0)]


def test_preaggregating_duplicates_matches_summed_terms_for_special_values(spark):
    values = [0.0, 1.0, -0.5, 2.0**900, -(2.0**899), np.inf, -np.inf, np.nan]
    pairs = list(combinations_with_replacement(values, 2))
    left = matrix(spark, [(i, 0, v) for i, v in enumerate(values)])
    right = matrix(spark, [(0, j, v) for j, pair in enumerate(pairs) for v in pair])
    assert repr(rows(multiply(left, right))) == repr(
        rows(sum_cells(product_terms(left, right)))
    )


def test_duplicates_on_both_sides_do_not_cause_join_explosion(spark, either_plan):
    duplicates = spark.range(1, 200_001).selectExpr(
        "least(id, 0) i", "least(id, 0) j", "0.5D v"
    )
    assert rows(multiply_with_term_counts(duplicates, duplicates)) == [
        (0, 0, 1e10, 4 * 10**10)
    ]


@pytest.mark.parametrize("entry", [(None, 0, 1.0), (0, None, 1.0), (0, 0, None)])
def test_null_index_or_value_raises_unless_skipped(spark, tmp_path, entry):
    write_rows(tmp_path / "table.parquet", [entry, (0, 0, 2.0)], ENTRY_SCHEMA)
    table = spark.read.parquet(str(tmp_path))
    other = matrix(spark, "0,0,3")
    strict = as_entries(table, "i", "j", "v")
    for operands in ((strict, other), (other, strict)):
        with pytest.raises(PySparkException, match="null index or value"):
            multiply(*operands).collect()
    assert rows(multiply(as_entries(table, "i", "j", "v", skip_nulls=True), other)) == [
        (0, 0, 6.0)
    ]


@pytest.mark.parametrize("exponent", [1, 3, 6])
def test_power_matches_numpy(spark, exponent):
    values = np.random.default_rng(1).integers(-1, 3, (5, 5))
    actual = to_numpy(power(from_numpy(spark, values), exponent), (5, 5))
    assert (actual == np.linalg.matrix_power(values, exponent)).all()


def test_chain_of_four_matrices_matches_numpy(spark):
    rng = np.random.default_rng(2)
    factors = [rng.integers(-2, 3, shape) for shape in ((6, 2), (2, 7), (7, 1), (1, 4))]
    actual = multiply_chain([from_numpy(spark, factor) for factor in factors])
    assert (to_numpy(actual, (6, 4)) == np.linalg.multi_dot(factors)).all()


def test_masked_product_of_different_operands(spark):
    left, right, _ = (
        matrix(spark, text) for text in PRODUCTS["unmatched entries vanish"]
    )
    actual = multiply_at(matrix(spark, "0,3,0 0,1,0 9,9,0"), left, right)
    assert rows(actual) == [(0, 1, None, 0), (0, 3, 5.0, 2), (9, 9, None, 0)]


def test_hot_key_chunks_concatenate_to_full_column(spark, either_plan):
    column = [(i % 20, float(i % 3)) for i in range(47)]
    left = matrix(spark, [(i, 0, v) for i, v in column] + [(1, 1, 1.0)])
    chunks = cogroup_operands(left, matrix(spark, "0,5,2"), piece_size=10).filter(
        "k = 0"
    )
    chunks = chunks.orderBy("piece").collect()
    assert [len(chunk.lhs) for chunk in chunks] == [10, 10, 10, 10, 7]
    assert [element for chunk in chunks for element in chunk.lhs] == sorted(column)
    assert [chunk.rhs for chunk in chunks] == [[(5, 2.0)], [], [], [], []]


@pytest.mark.parametrize("partitions", [1, 3])
def test_exact_gram_handles_cancellation_and_rounds_ties_to_even(spark, partitions):
    huge, tiny = 2.0**120, 2.0**-140
    vectors = [
        [huge, huge, 0.0, 0.0],
        [tiny, tiny, 0.0, 0.0],
        [huge, -huge, 0.0, 0.0],
        [0.0, 0.0, 1.0, 1.0],
        [0.0, 0.0, 2.0**-27, 2.0**-26],
    ]
    block = literal_frame(spark, list(enumerate(vectors)), BLOCK_SCHEMA).repartition(
        partitions
    )
    gram = to_numpy(exact_gram(block, 4), (4, 4))
    assert (gram[0, 1], gram[2, 3], gram[3, 3]) == (tiny * tiny, 1.0, 1 + 2.0**-52)


def test_dense_gram_skips_missing_elements(spark):
    vectors = [[np.inf], [1.0, 2.0], [np.inf, None, 3.0]]
    gram = dense_gram(
        literal_frame(spark, list(enumerate(vectors)), "i long, vec array<float>")
    )
    assert rows(gram.filter("i <= j")) == [
        (0, 0, np.inf),
        (0, 1, 2.0),
        (0, 2, np.inf),
        (1, 1, 4.0),
        (2, 2, 9.0),
    ]
