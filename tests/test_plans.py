"""Tests for skew handling, the structure of the main query plans, and lineage truncation."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.support import configured, matrix, get_query_plan, rows
from warpweft import multiply
from warpweft.inputs import read_operand_entries
from warpweft.operators.product import join_entries, multiply_sorted
from warpweft.operators.queries import returned_goods_product, row_major_sort
from warpweft.plans.lineage import (
    MaterializedFrame,
    materialize,
    scratch_tables,
    get_checkpoint_dir,
    split_steps_by_checkpoint,
)
from warpweft.plans.ordering import number_rows, top_n_per_group
from warpweft.plans.pairing import Tiling, balanced_join, partitions_for_join
from warpweft.plans.sizes import estimated_bytes, is_broadcastable
from warpweft.plans.skew import (
    HotKeys,
    RepeatedLookup,
    lookup,
    deterministic_salt,
    with_totals,
)


def largest_partition_fraction(df) -> float:
    counts = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def make_skewed_df(spark, n=3000):
    """Build a DataFrame in which two thirds of the rows have key 0."""
    return spark.range(n).selectExpr("if(id % 3 = 0, id, 0) AS k", "id AS x")


@pytest.mark.parametrize(("n_left", "n_right"), [(600, 600), (30_000, 3), (3, 30_000)])
def test_balanced_join_spreads_single_key_across_partitions(
    spark, either_plan, n_left, n_right
):
    left = spark.range(n_left, numPartitions=1).selectExpr(
        "id DIV 100000 AS k", "id AS a"
    )
    right = spark.range(n_right, numPartitions=1).selectExpr(
        "id DIV 100000 AS k", "id AS b"
    )
    joined = balanced_join(left, right, ["k"])
    assert joined.count() == joined.distinct().count() == n_left * n_right
    assert largest_partition_fraction(joined) < 0.4


def test_hot_key_is_split_even_if_key_count_misses_its_few_matches(spark, shuffled):
    left = spark.range(8_000_000).selectExpr("if(id % 100 = 0, 0, -id) AS k", "id AS a")
    right = spark.range(8_000_000).selectExpr("if(id < 3, 0, id) AS k")
    assert [row.k for row in Tiling.of(left, right, ["k"]).grids.collect()] == [0]


def test_join_keys_of_different_integer_types_match(spark, either_plan):
    left = spark.range(900).selectExpr("int(id % 3) AS k", "id AS a")
    right = spark.range(30).selectExpr("id % 3 AS k", "id AS b")
    assert balanced_join(left, right, ["k"]).count() == 9000


def test_balanced_join_spreads_duplicate_rows_across_partitions(spark, shuffled):
    left = spark.range(4000, numPartitions=40).selectExpr("id DIV 100000 AS k")
    joined = balanced_join(left, spark.range(1).selectExpr("id AS k"), ["k"])
    assert joined.count() == 4000 and largest_partition_fraction(joined) < 0.5


@pytest.mark.parametrize("value", ["1D", "double(id)"])
def test_duplicate_coordinates_in_one_file_are_spread_across_partitions(
    spark, either_plan, value
):
    duplicates = spark.range(2000, numPartitions=1).selectExpr(
        "0L AS i", "0L AS j", f"{value} AS v"
    )
    with MaterializedFrame(duplicates) as materialized:
        joined = join_entries(materialized.frame, materialized.frame)
        assert joined.count() == 4_000_000 and largest_partition_fraction(joined) < 0.33


def test_salt_uses_row_position_only_when_order_is_deterministic(spark):
    assert "monotonically" in str(
        deterministic_salt(make_skewed_df(spark).filter("x > 5"))
    )
    assert "monotonically" not in str(
        deterministic_salt(make_skewed_df(spark).repartition("x").filter("x > 5"))
    )


def test_large_highly_compressed_input_is_not_broadcast(spark):
    ones = spark.range(2_000_000).selectExpr(
        "id DIV 2000 AS i", "id % 2000 AS j", "1D AS v"
    )
    with MaterializedFrame(ones) as materialized, configured(
        spark, "spark.sql.autoBroadcastJoinThreshold", "2MB"
    ):
        assert estimated_bytes(materialized.frame) < 2**21 and not is_broadcastable(
            materialized.frame
        )
        assert "SortMergeJoin" in get_query_plan(
            multiply(materialized.frame, materialized.frame)
        )
        assert "SortMergeJoin" in get_query_plan(
            lookup(materialized.frame, materialized.frame, ["i", "j"])
        )


def test_small_operands_with_many_terms_get_more_tasks_than_cores(spark):
    operand = spark.range(10_000).selectExpr("id DIV 100000 AS k")
    with configured(spark, "spark.sql.shuffle.partitions", "200"):
        assert partitions_for_join(operand, operand, ["k"]) == 10**8 // 2**22


def test_only_frequent_keys_are_hot(spark, shuffled):
    assert [
        row.k for row in HotKeys.of(make_skewed_df(spark), ["k"]).pieces.collect()
    ] == [0]
    assert [
        row.k
        for row in HotKeys.of(make_skewed_df(spark, 5_000_000), ["k"]).pieces.collect()
    ] == [0]
    assert HotKeys.of(make_skewed_df(spark), ["x"]).pieces is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_matches_plain_join(spark, shuffled, how, first_key):
    lookup_df = spark.range(first_key, 1000).selectExpr("id AS k", "-id AS y")
    skewed_df = make_skewed_df(spark)
    assert rows(lookup(skewed_df, lookup_df, ["k"], how)) == rows(
        skewed_df.join(lookup_df, "k", how)
    )


def test_with_totals_handles_hot_and_regular_keys(spark, shuffled):
    expected = make_skewed_df(spark).join(
        make_skewed_df(spark).groupBy("k").agg(F.sum("x")), "k"
    )
    assert rows(with_totals(make_skewed_df(spark), ["k"], total=F.sum("x"))) == rows(
        expected
    )


def test_repeated_lookup_is_balanced_and_releases_cache(spark, shuffled):
    lookup_df = spark.range(3000).selectExpr("id AS k")
    with RepeatedLookup(make_skewed_df(spark), ["k"]) as repeated_lookup:
        assert "InMemoryTableScan" in get_query_plan(repeated_lookup.join(lookup_df))
        assert largest_partition_fraction(repeated_lookup.join(lookup_df)) < 0.4
    assert "InMemoryTableScan" not in get_query_plan(repeated_lookup.join(lookup_df))


def test_number_rows_splits_hot_group_across_partitions(spark):
    numbered = number_rows(
        make_skewed_df(spark).withColumn("k", expr("(k + 300) % 999")), ["k"], ["x"]
    )
    in_partition_order = numbered.collect()
    keys = [row.k for row in in_partition_order]
    assert [row.pos for row in in_partition_order] == list(range(1, 3001))
    assert in_partition_order == sorted(
        in_partition_order, key=lambda row: (row.k, row.x)
    )
    assert all(row.group_start == keys.index(row.k) + 1 for row in in_partition_order)
    assert largest_partition_fraction(numbered) < 0.4


@pytest.mark.parametrize("n_rows", [0, 1, 3, 5000])
def test_number_rows_uses_one_shuffle_even_with_duplicates(spark, n_rows):
    entries = spark.range(n_rows, numPartitions=9).selectExpr(
        "least(id, 2) AS k", "0 AS x"
    )
    numbered = number_rows(entries, ["k"], ["x"])
    assert get_query_plan(numbered).count("- Exchange") == 1
    assert rows(numbered) == [
        (n + 1, min(n, 2), 0, min(n, 2) + 1) for n in range(n_rows)
    ]


def test_sorted_product_does_not_recompute_join_for_range_sampling(
    spark, either_plan, sample_dir
):
    sorted_product = multiply_sorted(*read_operand_entries(spark, sample_dir))
    _, sampled_plan = get_query_plan(sorted_product).split("rangepartitioning")
    assert "Join" not in sampled_plan.split("Exchange")[0]
    cells = [(i, j) for i, j, _ in sorted_product.collect()]
    assert cells == rows(multiply(*read_operand_entries(spark, sample_dir)).drop("v"))


def test_row_major_files_are_globally_sorted(spark, sample_dir):
    files = sorted(row_major_sort(spark, sample_dir).inputFiles())
    positions = [
        pos for name in files for pos in pq.read_table(name)["pos"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    assert "row_number(), 5, Partial" in get_query_plan(
        top_n_per_group(make_skewed_df(spark), ["k"], ["x"], 5)
    )


def test_large_product_uses_one_join_and_partial_aggregation(
    spark, shuffled, sample_dir
):
    plan = get_query_plan(multiply(*read_operand_entries(spark, sample_dir)))
    assert plan.count("SortMergeJoin") == 1 and "partial_sum" in plan
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 3
    assert "rangepartitioning" not in plan and "Python" not in plan


def test_terms_are_not_shuffled_when_right_operand_is_broadcast(spark, sample_dir):
    plan = get_query_plan(multiply(*read_operand_entries(spark, sample_dir)))
    plan_above_join, _ = plan.split("BroadcastHashJoin")
    assert "Exchange" not in plan_above_join


def test_small_left_operand_filters_large_right_operand_before_shuffle(
    spark, sample_dir
):
    large_operand, _ = read_operand_entries(spark, sample_dir)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "1KB"):
        plan = get_query_plan(multiply(matrix(spark, "0,0,1"), large_operand))
    _, plan_below_semi_join = plan.split("LeftSemi")
    plan_above_scan, _ = plan_below_semi_join.split("FileScan")
    assert "Exchange" not in plan_above_scan


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(l_returnflag,R)" in get_query_plan(
        returned_goods_product(spark, sample_dir)
    )


def test_materialized_frame_keeps_files_in_checkpoint_dir_until_replaced(spark):
    def get_files(materialized):
        return [Path(urlparse(uri).path) for uri in materialized.frame.inputFiles()]

    with MaterializedFrame(spark.range(10), total=F.sum("id")) as materialized:
        original_files = get_files(materialized)
        assert materialized["total"] == 45
        assert all(
            file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            for file in original_files
        )
        materialized.replace(materialized.frame.filter("id < 3"), total=F.sum("id"))
        assert materialized["total"] == 3 and not any(map(Path.exists, original_files))
        assert all(map(Path.exists, get_files(materialized)))
    assert not any(map(Path.exists, get_files(materialized)))


def test_scratch_tables_are_deleted_on_exit_and_materialized_frames_remain(spark):
    with scratch_tables():
        scratch_df = materialize(spark.range(5))
        retained_df = MaterializedFrame(scratch_df).frame
    assert not any(Path(urlparse(uri).path).exists() for uri in scratch_df.inputFiles())
    assert retained_df.count() == materialize(spark.range(5)).count() == 5


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    flaky_df = spark.range(100).mapInArrow(fail_first_attempt, "id long")
    with MaterializedFrame(flaky_df, n=count("*")) as materialized:
        assert materialized["n"] == materialized.frame.count() == 100


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "/shared"


def test_local_session_gets_stable_checkpoint_dir_without_config_changes():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
        and local_session.conf == {}
    )


def test_step_groups_cover_every_step_once():
    assert [list(group) for group in split_steps_by_checkpoint(7, size=3)] == [
        [1, 2, 3],
        [4, 5, 6],
        [7],
    ]
    assert split_steps_by_checkpoint(0) == []
