"""Skew-resistant many-to-one joins and per-group aggregates.

Adaptive query execution cannot split a hot key when the other side of the join comes directly
from an aggregate, or inside a window. This module detects hot keys in a counting pass and salts
them. The counts only affect partitioning, so inaccurate estimates never change the join result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from warpweft.plans.sizes import (
    estimated_bytes,
    prevent_unsafe_broadcast,
    is_broadcastable,
    literal_frame,
    partitions_for_frame,
    get_shuffle_partitions,
)

# A key is hot above 1/4 of the average partition load. It is split into salt buckets of 1/16 of
# that load, so a partition that receives several buckets still stays near the average.
_HEAVY_KEYS_PER_PARTITION = 4
_PIECES_PER_PARTITION = 16

# Target sample size in bytes and minimum sampling fraction for counting keys.
_BYTES_TO_COUNT, _LEAST_FRACTION = 2**20, 1 / 32

# Above this size, caching the rows is cheaper than broadcasting them on every iteration.
_MIN_CACHE_BYTES = 2**20

# Logical plan nodes that produce rows in the same order when a task is retried.
_DETERMINISTIC_ORDER_NODES = {
    "Relation",
    "LocalRelation",
    "Range",
    "Filter",
    "Project",
    "Union",
}


def sample_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, float]:
    """Return a sample of the key columns for skew detection, and the inverse sampling fraction."""
    fraction = min(
        max(_BYTES_TO_COUNT / max(estimated_bytes(rows), 1), _LEAST_FRACTION), 1.0
    )
    return rows.select(*keys).sample(fraction, seed=0), 1 / fraction


def find_hot_keys(key_loads: DataFrame) -> DataFrame | None:
    """Return the keys whose ``load`` is too large for one task, or None if there are none.

    The added ``_pieces`` column is each key's salt bucket count. Since the loads sum to the total,
    there are at most four hot keys per shuffle partition, so they are safe to collect and
    broadcast.
    """
    spark = key_loads.sparkSession
    relative_load = try_divide(
        "load", key_loads.agg(F.sum("load")).scalar()
    ) * get_shuffle_partitions(spark)
    bucket_counts = key_loads.withColumn(
        "_pieces", ceil(relative_load * _PIECES_PER_PARTITION)
    )
    hot_keys = bucket_counts.filter(
        col("_pieces") > _PIECES_PER_PARTITION // _HEAVY_KEYS_PER_PARTITION
    )
    rows = hot_keys.collect()
    return literal_frame(spark, rows, hot_keys.schema) if rows else None


def deterministic_salt(df: DataFrame) -> Column:
    """Return a hash column that distributes rows evenly and is stable across task retries.

    File scans have a deterministic row order, so the row position is hashed, which also spreads
    duplicate rows. After a shuffle the order may change, so only the partition ID and integer
    columns are hashed: a floating-point sum may differ in its low bits on retry, and a row whose
    salt changed would be lost or duplicated. Materialize such a DataFrame first if many of its
    rows have the same values in all integer columns.
    """
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    plan_nodes = re.findall(r"^[ :+-]*(\S+)", plan, re.MULTILINE)
    if _DETERMINISTIC_ORDER_NODES.issuperset(plan_nodes) and "JDBCRelation" not in plan:
        return xxhash64(monotonically_increasing_id())
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return xxhash64(*integer_cols, spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that are too frequent for one task, with their salt bucket counts."""

    keys: Sequence[str]
    pieces: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in ``rows``. Broadcastable inputs fit in one task and are skipped."""
        if is_broadcastable(rows):
            return cls(keys)
        sample, _ = sample_keys(rows, keys)
        hot_keys = find_hot_keys(sample.groupBy(*keys).agg(count("*").alias("load")))
        return cls(keys, None if hot_keys is None else broadcast(hot_keys.drop("load")))

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of :meth:`salt` and :meth:`replicate`."""
        return [*self.keys] if self.pieces is None else [*self.keys, "_piece"]

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return self._with_piece(
            rows, pmod(deterministic_salt(rows), coalesce("_pieces", lit(1)))
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        max_salt = coalesce("_pieces", lit(1)) - 1
        return self._with_piece(table, explode(sequence(lit(0), max_salt)))

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with one or very few rows per key, salting hot keys."""
        replicated = prevent_unsafe_broadcast(self.replicate(table))
        return self.salt(rows).join(replicated, self.salted_keys, how).drop("_piece")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into regular and hot-key rows. The latter is None if there are no hot keys."""
        if self.pieces is None:
            return rows, None
        keys = list(self.keys)
        return rows.join(self.pieces, keys, "left_anti"), rows.join(
            self.pieces, keys, "left_semi"
        )

    def with_totals(self, rows: DataFrame, **aggs: Column) -> DataFrame:
        """Add per-group aggregates, using a window for regular keys and a join for hot keys."""
        regular_rows, hot_rows = self.split(rows)
        window = Window.partitionBy(*self.keys)
        result = regular_rows.withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )
        if hot_rows is None:
            return result
        hot_aggs = hot_rows.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return result.unionByName(hot_rows.join(broadcast(hot_aggs), list(self.keys)))

    def _with_piece(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.pieces is None:
            return df
        with_bucket_counts = df.join(self.pieces, list(self.keys), "left")
        return with_bucket_counts.select(*df.columns, salt.alias("_piece"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key (inner, left, left_semi or left_anti).

    ``like`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to sample
    for hot keys.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    return HotKeys.of(rows if like is None else like, keys).lookup(rows, table, how)


def lookup_both_indices(
    cells: DataFrame, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by ``i`` on both cell indices, suffixing its columns ``_i`` and ``_j``."""
    value_cols = [name for name in table.columns if name != "i"]
    joined = cells
    for key in ("i", "j"):
        renamed = table.select(
            col("i").alias(key), *(col(c).alias(f"{c}_{key}") for c in value_cols)
        )
        joined = lookup(joined, renamed, [key], how, like=cells)
    return joined


def with_totals(rows: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add per-group aggregates to each row, handling skewed groups."""
    return HotKeys.of(rows, keys).with_totals(rows, **aggs)


class RepeatedLookup:
    """Joins the same materialized rows to a new lookup table on each iteration.

    Large inputs are salted, repartitioned and sorted once and then cached, so each iteration only
    shuffles or broadcasts the lookup table. If an executor is lost, its cached partitions are
    recomputed from the materialized rows. Exiting the ``with`` block unpersists the cache.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], min_partitions: int = 1
    ) -> None:
        self._hot = HotKeys.of(rows, keys)
        self._cached = (
            not is_broadcastable(rows) or estimated_bytes(rows) > _MIN_CACHE_BYTES
        )
        self._rows = self._hot.salt(rows)
        if self._cached:
            salted_keys = self._hot.salted_keys
            self._partitions = max(partitions_for_frame(rows), min_partitions)
            partitioned = self._rows.repartition(self._partitions, *salted_keys)
            self._rows = partitioned.sortWithinPartitions(*salted_keys)
            self._rows.persist(StorageLevel.MEMORY_AND_DISK).count()

    def join(self, table: DataFrame) -> DataFrame:
        """Return the inner join of the rows with ``table``."""
        if not self._cached:
            return self._rows.join(table, list(self._hot.keys))
        if is_broadcastable(table):
            return self._rows.join(broadcast(table), list(self._hot.keys)).drop(
                "_piece"
            )
        # Match the cached partitioning, or Spark would reshuffle the cached rows when an aggregate
        # leaves the lookup table with more partitions.
        partitioned = self._hot.replicate(table).repartition(
            self._partitions, *self._hot.salted_keys
        )
        return self._rows.join(partitioned.hint("merge"), self._hot.salted_keys).drop(
            "_piece"
        )

    def __enter__(self):
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached:
            self._rows.unpersist()
