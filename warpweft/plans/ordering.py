"""Sorting, row numbering and ranking without moving a table or skewed group to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lit,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from warpweft.plans.lineage import MaterializedFrame
from warpweft.plans.sizes import (
    literal_frame,
    partitions_for_frame,
    partitions_for_entries,
)

# Sample sizes for estimating range boundaries, matching those of Spark's own sort.
_SAMPLES_PER_RANGE, _MOST_SAMPLES = 100, 1_000_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark also applies a ``row_number`` limit before the shuffle (for ``n`` up to 1,000), so each
    task shuffles at most ``n`` rows of even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def sort_for_write(
    df: DataFrame, sort_cols: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Range-partition and sort rows so the output files are globally sorted in file name order.

    If ``n_rows`` is given, the partition count scales with it to keep partition sizes bounded.
    """
    n_partitions = max(
        partitions_for_frame(df), partitions_for_entries(df.sparkSession, n_rows)
    )
    return df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], secondary_cols: Sequence[str]
) -> DataFrame:
    """Sort by ``group_cols`` and then ``secondary_cols``, and number all rows from 1 in ``pos``.

    ``group_start`` is the ``pos`` of the group's first row. Rows are split into evenly sized
    ranges, whose boundaries may fall inside large groups and runs of ties. Range sizes are
    counted without shuffling the rows, so one shuffle both sorts and numbers them. The output
    partitions are in order and ready to be written.
    """
    sort_cols = [*group_cols, *secondary_cols]
    n_ranges = partitions_for_frame(df)
    # Materialize the tiebreaker so that the count and the shuffle agree on each row's range.
    materialized = MaterializedFrame(
        df.withColumn("_origin", spark_partition_id()), n=count("*")
    )
    ranged_df = _assign_ranges(
        materialized.frame,
        materialized["n"],
        group_cols,
        [*sort_cols, "_origin"],
        n_ranges,
    )
    range_window = Window.partitionBy("_range")
    return (
        ranged_df.repartitionById(n_ranges, "_range")
        .withColumn("_place", F.row_number().over(range_window.orderBy(*sort_cols)))
        .withColumn("_start", rank().over(range_window.orderBy(*group_cols)))
        .join(broadcast(_range_offsets(ranged_df)), "_range", "left")
        .sortWithinPartitions("_place")
        .select(
            expr("_before + _place AS pos"),
            *df.columns,
            expr("_before + _start - if(_began_earlier, _carried, 0) AS group_start"),
        )
    )


def _assign_ranges(
    df: DataFrame,
    n_rows: int,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    n_ranges: int,
) -> DataFrame:
    """Add each row's ``_range`` and flag whether its group reaches the lower or upper bound."""
    n_samples = min(_SAMPLES_PER_RANGE * n_ranges, _MOST_SAMPLES)
    sample = df.sample(min(n_samples / max(n_rows, 1), 1.0), seed=0)
    stride = -(-min(n_samples, n_rows + 1) // n_ranges)
    sorted_keys = sort_array(collect_list(struct(*sort_cols)))
    candidate_bounds = F.filter(sorted_keys, lambda _, index: (index + 1) % stride == 0)
    bounds_df = sample.agg(F.slice(candidate_bounds, 1, n_ranges - 1).alias("bounds"))
    bounds = df.sparkSession.createDataFrame(
        bounds_df.toArrow(), bounds_df.schema
    ).scalar()

    # Binary search for the number of bounds below the row's sort key.
    ranged_df = df.withColumn("_range", lit(0))
    range_id = col("_range")
    for bit in reversed(range((n_ranges - 1).bit_length())):
        is_above = get(bounds, range_id + 2**bit - 1) < struct(*sort_cols)
        ranged_df = ranged_df.withColumn(
            "_range", range_id + when(is_above, 2**bit).otherwise(0)
        )

    def is_same_group(bound: Column) -> Column:
        keys_match = struct(
            *(bound[name].alias(name) for name in group_cols)
        ) == struct(*group_cols)
        return bound.isNotNull() & keys_match

    return ranged_df.withColumns(
        {
            "_began_earlier": is_same_group(get(bounds, range_id - 1)),
            "_may_go_on": is_same_group(get(bounds, range_id)),
        }
    )


def _range_offsets(ranged_df: DataFrame) -> DataFrame:
    """Count the rows preceding each range, in total and in the group at its lower bound."""
    counts = count("*"), count_if("_began_earlier"), count_if("_may_go_on")
    offsets, row_offset, group_offset = [], 0, 0
    for range_id, n_rows, n_continued, n_trailing in sorted(
        ranged_df.groupBy("_range").agg(*counts).collect()
    ):
        offsets.append((range_id, row_offset, group_offset))
        row_offset += n_rows
        group_offset = n_trailing + (group_offset if n_continued == n_rows else 0)
    return literal_frame(
        ranged_df.sparkSession, offsets, "_range int, _before long, _carried long"
    )
