"""Scaling tests for large operands: term shuffles, stored tables and task sizes."""

from __future__ import annotations

from concurrent.futures import wait
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.logs import make_edit
from tests.support import configured, from_numpy, matrix, get_query_plan, rows, to_numpy
from warpweft.analysis.cells import (
    explain_cells,
    multiply_top_k_per_row,
    multiply_and_prune,
)
from warpweft.analysis.profiles import profile_matrices
from warpweft.estimates import leaders, sparse_neighbours
from warpweft.jobs import files
from warpweft.jobs.appends import IncrementalProduct
from warpweft.jobs.edits import MutableProduct
from warpweft.operators.algebra import min_plus, multiply_chain
from warpweft.operators.product import multiply, join_cells_by_row
from warpweft.plans.pairing import Tiling
from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import EDIT_SCHEMA


@pytest.fixture(autouse=True)
def no_background_queries(query_runs):
    """Wait for background queries, because the patches in this module affect every thread."""
    wait(query_runs.values())


def sparse_values(seed: int, shape=(60, 60), density=0.1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.uniform(0.5, 1.5, shape) * (rng.random(shape) < density)


def test_all_batches_of_large_bucket_are_scored_against_same_leaders(spark):
    values = sparse_values(0, (150, 6), density=1)
    members = literal_frame(
        spark,
        [
            (i % 2, -float(i), i, list(range(6)), row.tolist())
            for i, row in enumerate(values)
        ],
        "bucket long, strength double, i long, js array<long>, vs array<double>",
    )
    with mock.patch.object(leaders, "_CELLS_PER_BATCH", 100):
        actual = rows(leaders.top_k_leader_products(members, range(3, 71), 2))
    products, expected = values @ values.T, []
    for i, row in enumerate(products):
        candidates = sorted(
            (j for j in range(4 + i % 2, 140, 2) if j != i), key=row.item
        )
        expected += sorted((i, j, row[j]) for j in candidates[-2:])
    assert np.allclose(actual, expected)


def test_similarity_search_skips_masked_product_for_short_rows(spark, shuffled):
    values = sparse_values(1, (40, 100), density=0.2)
    with mock.patch.object(
        sparse_neighbours, "multiply_at", side_effect=AssertionError
    ):
        actual = rows(sparse_neighbours.find_similar_rows(from_numpy(spark, values), 5))
    unit_rows = values / np.linalg.norm(values, axis=1, keepdims=True)
    cosines = unit_rows @ unit_rows.T - np.eye(40)
    assert all(np.isclose(cosine, cosines[i, j]) for i, j, cosine in actual)
    assert sum(j in np.argsort(cosines[i])[-5:] for i, j, _ in actual) >= 0.8 * 5 * 40


@pytest.fixture
def small_tasks(spark, shuffled):
    """Lower the advisory partition size to 128 entries per task."""
    with configured(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096"):
        yield


def test_large_product_uses_more_partitions_and_output_files(
    spark, small_tasks, tmp_path
):
    values = sparse_values(2)
    cells = from_numpy(spark, values)
    assert multiply(cells, cells).rdd.getNumPartitions() > 8
    stored = IncrementalProduct(spark, str(tmp_path), cells, cells).read()
    assert len(stored.inputFiles()) > 8
    assert np.allclose(to_numpy(stored, values.shape), values @ values)


def assert_one_shuffle_by_row(spark, operator):
    """Assert that a sort-merge plan shuffles terms once and matches the broadcast plan's result."""
    left, right = (
        from_numpy(spark, np.round(8 * sparse_values(seed))) for seed in (3, 4)
    )
    expected = rows(operator(left, right))
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = operator(left, right)
        post_join_plan, _ = get_query_plan(result).split("SortMergeJoin")
        _, map_side_plan = post_join_plan.split("Exchange")
        assert "Aggregate" not in map_side_plan and rows(result) == expected != []


def test_multiply_and_prune_shuffles_terms_once(spark):
    assert_one_shuffle_by_row(
        spark, lambda left, right: multiply_and_prune(left, right, 0.25)
    )


def test_skewed_row_is_split_across_partitions(spark, small_tasks):
    left = matrix(spark, [(0, k, 1) for k in range(100)])
    right = matrix(spark, [(k, 10 * k + j, 1) for k in range(100) for j in range(10)])
    partition_sizes = rows(
        join_cells_by_row(left, right).groupBy(spark_partition_id()).count()
    )
    assert max(n for _, n in partition_sizes) < 500


def test_refresh_recomputes_edited_rows_with_row_grouped_join(
    spark, shuffled, tmp_path
):
    product = MutableProduct(
        spark, str(tmp_path), matrix(spark, "0,5,2"), matrix(spark, "1,0,3")
    )
    edits = literal_frame(spark, [make_edit(1, 1, 0, 4.0, 0)], EDIT_SCHEMA)
    join = Tiling.join_in_groups
    with mock.patch.object(
        Tiling, "join_in_groups", autospec=True, side_effect=join
    ) as join_spy:
        assert rows(product.refresh(edits)) == [(1, 5, 6.0, 8.0, "update")]
    join_spy.assert_called_once()


def test_explain_cells_shuffles_terms_once(spark):
    assert_one_shuffle_by_row(spark, explain_cells)


def test_last_product_in_chain_shuffles_terms_once(spark):
    assert_one_shuffle_by_row(
        spark, lambda left, right: multiply_chain([left, right, left])
    )


def test_profile_repartitions_all_but_hot_keys_before_aggregating(spark, small_tasks):
    entries = matrix(spark, [(i, i % 7, 1) for i in range(1, 301)] + [(0, 0, 0)] * 340)
    profile = profile_matrices({"m": entries})
    assert ", 20), REPARTITION_BY_NUM" in get_query_plan(profile)
    assert rows(profile) == [
        ("m", 640, 0, 0, 340, 301, 301, 7, 0, 300, 0, 6, 340, 382, 300**0.5)
    ]


@pytest.mark.parametrize(("repeats", "shuffles"), [(1, 1), (10, 2)])
def test_terms_with_few_duplicate_keys_shuffle_once(
    spark, shuffled, tmp_path, repeats, shuffles
):
    cells = [(i, j) for i in range(-10, 10) for j in range(10)]
    matrix(spark, [(i, j, 1) for i, j in cells[::-1]] * repeats).write.parquet(
        f"{tmp_path}/terms"
    )
    with mock.patch.object(files, "write_matrix") as mock_write:
        files.sum_terms(spark, f"{tmp_path}/terms", f"{tmp_path}/sums")
    sorted_df = mock_write.call_args.args[0]
    assert get_query_plan(sorted_df).count("Exchange") == shuffles
    assert sorted_df.collect() == [(i, j, repeats) for i, j in cells]


def test_top_k_per_row_shuffles_terms_once(spark):
    assert_one_shuffle_by_row(
        spark, lambda left, right: multiply_top_k_per_row(left, right, 5)
    )


def test_min_plus_shuffles_terms_once(spark):
    assert_one_shuffle_by_row(spark, min_plus)
