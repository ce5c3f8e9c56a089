"""The many-to-many join behind a matrix product, load-balanced by output row count.

A join key with p left and q right rows produces p * q pairs. Its input can be tiny while its
output dominates the job, and Spark's built-in skew handling considers only input bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from warpweft.plans.sizes import (
    entries_per_task,
    estimated_bytes,
    is_broadcastable,
    partitions_for_frame,
    partitions_for_entries,
    get_shuffle_partitions,
)
from warpweft.plans.skew import find_hot_keys, sample_keys, deterministic_salt

# If both sides are small, broadcast the right one unless it is over this many times larger than
# the left, which would then have too few rows to distribute across tasks.
_RIGHT_SIDE_BIAS = 8

# Assume a key sampled this often has at least one sampled row on each side, since the sample may
# have missed all of its few matches.
_MIN_SAMPLE_FREQUENCY = 32

# Target output rows per task, and the input size below which a join cannot fill many such tasks.
_PAIRS_PER_PARTITION = 2**22
_BYTES_OF_FEW_PAIRS = 2**15

# A group with more left rows than this has many per task, so map-side aggregation may shrink it.
_LARGE_GROUP_THRESHOLD = 256

# A task can emit this many times as many pairs as it could aggregate in the same memory.
_PARTITIONS_FED_PER_TASK = 4


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], together: Sequence[str] = ()
) -> DataFrame:
    """Inner join two DataFrames on ``keys``, distributing the output evenly across tasks.

    A side that passes the size check is broadcast. Otherwise both are scanned once to count their
    keys and then shuffled using a :class:`Tiling`, so inputs that are expensive to compute should
    be materialized first.

    ``together`` lists the columns of ``left`` that the caller will group by. If ``right`` is
    broadcast, each group is colocated in one partition and the output needs no shuffle. Pass it
    only if each group has one row per key, which bounds its output by the row count of ``right``.
    """
    keys = list(keys)
    if should_broadcast_right(left, right):
        return _broadcast_join(left, right, keys, together)
    if is_broadcastable(left):
        return _broadcast_join(right, left, keys, ())
    return Tiling.of(left, right, keys).join(left, right)


def join_for_grouping(
    left: DataFrame, right: DataFrame, keys: Sequence[str], together: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Join like :func:`balanced_join`, also returning whether each group is in one partition.

    If so, aggregations, windows and rankings grouped by ``together`` need no further shuffle.
    """
    if should_broadcast_right(left, right):
        return balanced_join(left, right, keys, together), True
    if is_broadcastable(left) or not (
        n_partitions := partitions_for_groups(left, right, keys, together)
    ):
        return balanced_join(left, right, keys), False
    return (
        Tiling.of(left, right, keys).join_in_groups(
            left, right, together, n_partitions
        ),
        True,
    )


def partitions_for_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], together: Sequence[str]
) -> int | None:
    """Estimate how many partitions the join output needs when partitioned by ``together``.

    Return None if a group could be too large for one task, or if most pairs are in large groups
    that are better aggregated map-side. The estimate affects only partitioning, not results.
    """
    sample, weight = sample_keys(left, list(dict.fromkeys([*keys, *together])))
    match_counts = right.groupBy(*keys).agg(count("*").alias("_partners"))
    groups = sample.join(match_counts.hint("merge"), list(keys)).groupBy(*together)
    group_loads = groups.agg(
        (F.sum("_partners") * weight).alias("load"),
        (1 + (count("*") - 1) * weight > _LARGE_GROUP_THRESHOLD).alias("is_long"),
    )
    # The left row with the most matches may be missing from the sample.
    max_unsampled_load = match_counts.agg(F.max("_partners") * weight).scalar()
    summary = group_loads.agg(
        F.sum("load"), expr("sum(load) FILTER (WHERE is_long)"), F.max("load")
    ).select("*", max_unsampled_load)
    total_load, large_group_load, *max_loads = (value or 0 for value in summary.first())
    spark = left.sparkSession
    if max(max_loads) > entries_per_task(spark) or 2 * large_group_load > total_load:
        return None
    return partitions_for_entries(spark, total_load)


def should_broadcast_right(left: DataFrame, right: DataFrame) -> bool:
    """Return whether :func:`balanced_join` should broadcast ``right``."""
    return is_broadcastable(right) and estimated_bytes(
        right
    ) <= _RIGHT_SIDE_BIAS * estimated_bytes(left)


def partitions_for_join(df: DataFrame, small_df: DataFrame, keys: Sequence[str]) -> int:
    """Choose a partition count for a broadcast join, capped at the shuffle partition count.

    Output rows are counted only if they could require more partitions than the size of ``df`` does.
    """
    min_partitions = partitions_for_frame(df)
    max_partitions = get_shuffle_partitions(df.sparkSession)
    if (
        min_partitions == max_partitions
        or max(map(estimated_bytes, (df, small_df))) < _BYTES_OF_FEW_PAIRS
    ):
        return min_partitions
    match_counts = broadcast(small_df.groupBy(*keys).agg(count("*").alias("_partners")))
    n_pairs = df.join(match_counts, list(keys)).agg(F.sum("_partners")).first()[0] or 0
    return min(max(n_pairs // _PAIRS_PER_PARTITION, min_partitions), max_partitions)


@dataclass(frozen=True)
class Tiling:
    """A skew join plan that splits each hot key's output into a grid of tiles across tasks.

    A left row is replicated to all tiles in one grid row and a right row to all tiles in one grid
    column, so each pair is produced in exactly one tile. Tiles are nearly square to minimize
    replication; a large side joined to a small one is only split, never replicated.
    """

    keys: Sequence[str]
    grids: DataFrame | None

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Tiling:
        """Estimate each key's left and right row counts (``p`` and ``q``) and size the grids."""
        left_sample, left_weight = sample_keys(left, keys)
        right_sample, right_weight = sample_keys(right, keys)
        samples = left_sample.withColumn("is_left", lit(True)).union(
            right_sample.withColumn("is_left", lit(False))
        )
        min_count = (count("*") >= _MIN_SAMPLE_FREQUENCY).cast("int")
        counts = samples.groupBy(*keys).agg(
            (greatest(count_if("is_left"), min_count) * left_weight).alias("p"),
            (greatest(count_if(~col("is_left")), min_count) * right_weight).alias("q"),
        )
        hot_keys = find_hot_keys(counts.withColumn("load", expr("p * q + p + q")))
        if hot_keys is None:
            return cls(keys, None)
        height_sql = "greatest(1, least(_pieces, ceil(p), ceil(sqrt(_pieces * p / greatest(q, 1)))))"
        width_sql = "greatest(1, least(ceil(q), ceil(_pieces / _down)))"
        grids = hot_keys.withColumn("_down", expr(height_sql)).withColumn(
            "_across", expr(width_sql)
        )
        return cls(keys, grids)

    def has_key_with(self, rows_per_side: int) -> bool:
        """Return whether any hot key has at least ``rows_per_side`` estimated rows on each side."""
        is_large = least("p", "q") >= rows_per_side
        return self.grids is not None and not self.grids.filter(is_large).isEmpty()

    def join_in_groups(
        self,
        left: DataFrame,
        right: DataFrame,
        together: Sequence[str],
        n_partitions: int,
    ) -> DataFrame:
        """Join both sides and repartition the output by ``together`` into ``n_partitions``."""
        return self.join_to_feed(left, right, n_partitions).repartition(
            n_partitions, *together
        )

    def join_to_feed(
        self, left: DataFrame, right: DataFrame, n_partitions: int
    ) -> DataFrame:
        """Join with enough tasks to feed a downstream shuffle into ``n_partitions``."""
        return self.join(left, right, n_partitions // _PARTITIONS_FED_PER_TASK)

    def join(
        self, left: DataFrame, right: DataFrame, min_partitions: int = 1
    ) -> DataFrame:
        """Shuffle and join both sides by key, assigning a hot key's tiles to consecutive tasks.

        An explicit partition count stops Spark from coalescing small partitions before the join.
        """
        keys = list(self.keys)
        n_partitions = max(get_shuffle_partitions(left.sparkSession), min_partitions)
        if self.grids is None:
            left, right = (
                side.repartition(n_partitions, *keys) for side in (left, right)
            )
            return left.join(right.hint("merge"), keys)

        grids = broadcast(self.grids.select(*keys, "_down", "_across"))
        height = coalesce("_down", lit(1))
        width = coalesce("_across", lit(1))
        salt = col("_line")
        grid_row = sequence(salt * width, (salt + 1) * width - 1)
        grid_column = sequence(salt, height * width - 1, width)
        key_hash = F.hash(*(col(key).cast(grids.schema[key].dataType) for key in keys))
        partition_id = pmod(key_hash + col("_tile"), n_partitions)
        left, right = (
            side.join(grids, keys, "left")
            .withColumn("_line", pmod(deterministic_salt(side), n_salts))
            .select(*side.columns, explode(tiles).alias("_tile"))
            .withColumn("_task", partition_id.cast("int"))
            .repartitionById(n_partitions, "_task")
            for side, n_salts, tiles in (
                (left, height, grid_row),
                (right, width, grid_column),
            )
        )
        return left.join(right.hint("merge"), [*keys, "_tile", "_task"]).drop(
            "_tile", "_task"
        )


def _broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: list[str], together: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` before the join fans out, as a hot key's rows may all be in one file."""
    n_partitions = partitions_for_join(df, small_df, keys)
    filtered_df = (
        df if is_broadcastable(df) else df.join(broadcast(small_df), keys, "left_semi")
    )
    if together:
        repartitioned_df = filtered_df.repartition(n_partitions, *together)
    else:
        repartitioned_df = filtered_df.withColumn(
            "_place", deterministic_salt(df)
        ).repartition(n_partitions, "_place")
    return repartitioned_df.join(broadcast(small_df), keys).drop("_place")
