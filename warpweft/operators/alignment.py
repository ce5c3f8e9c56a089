"""Matrix layouts for downstream consumers: cogrouped operands and row-major order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from warpweft.plans.lineage import materialize
from warpweft.plans.ordering import number_rows
from warpweft.plans.skew import HotKeys, lookup

LEFT_TAG, RIGHT_TAG = 0, 1


def tag_operands(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both operands as ``(k, tag, idx, v)``, where ``idx`` is the non-shared index."""
    return left.selectExpr("j AS k", f"{LEFT_TAG} AS tag", "i AS idx", "v").unionByName(
        right.selectExpr("i AS k", f"{RIGHT_TAG} AS tag", "j AS idx", "v")
    )


def cogroup_operands(
    left: DataFrame, right: DataFrame, piece_size: int = 1000
) -> DataFrame:
    """Cogroup column ``k`` of the left matrix with row ``k`` of the right, as sorted arrays.

    Arrays are split into numbered chunks of ``piece_size`` so that every row fits in a task.
    Non-skewed keys are numbered with a window function, and hot keys with a distributed sort.
    """
    tagged = tag_operands(left, right)
    non_skewed, skewed = HotKeys.of(tagged, ["k"]).split(tagged)
    window = Window.partitionBy("k", "tag").orderBy("idx", "v")
    chunks = _group_into_chunks(
        non_skewed.repartition("k"), row_number().over(window) - 1, piece_size
    )
    if skewed is None:
        return chunks
    numbered = number_rows(skewed, ["k", "tag"], ["idx", "v"])
    return chunks.unionByName(
        _group_into_chunks(numbered, expr("pos - group_start"), piece_size)
    )


def _group_into_chunks(
    tagged: DataFrame, position_in_group: Column, piece_size: int
) -> DataFrame:
    def collect_chunk(tag: int) -> Column:
        return sort_array(collect_list(when(col("tag") == tag, struct("idx", "v"))))

    return (
        tagged.withColumn("place", position_in_group)
        .groupBy("k", expr(f"int(place DIV {piece_size})").alias("piece"))
        .agg(
            collect_chunk(LEFT_TAG).alias("lhs"), collect_chunk(RIGHT_TAG).alias("rhs")
        )
    )


def sort_row_major(entries: DataFrame) -> DataFrame:
    """Sort entries by row, column and value, and add compressed sparse row (CSR) offsets.

    ``pos`` is an entry's 1-based position, and ``row_start`` is that of its row's first entry.
    """
    return number_rows(entries, ["i"], ["j", "v"]).withColumnRenamed(
        "group_start", "row_start"
    )


def with_compact_indices(cells: DataFrame) -> DataFrame:
    """Add contiguous 0-based indices ``row_no`` and ``column_no``, assigned in label order.

    Tools that allocate by shape or use 32-bit indices need these instead of opaque labels.
    """
    indexed = cells
    for index_col, output_col in (("i", "row_no"), ("j", "column_no")):
        labels = number_rows(cells.select(index_col).distinct(), [index_col], [])
        mapping = materialize(
            labels.select(index_col, (col("pos") - 1).alias(output_col))
        )
        indexed = lookup(indexed, mapping, [index_col], like=cells)
    return indexed.select(*cells.columns, "row_no", "column_no")
