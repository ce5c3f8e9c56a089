"""Pre-run profiling, computed from the operands without multiplying them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    try_divide,
    when,
    xxhash64,
)

from warpweft.functions.numbers import is_finite
from warpweft.operators.entries import is_complete, transpose
from warpweft.operators.product import count_by_shared_index
from warpweft.plans.lineage import union_all
from warpweft.plans.sizes import is_broadcastable, literal_frame, partitions_for_entries
from warpweft.plans.skew import HotKeys, lookup

_CELL_KEYS = ("matrix", "i", "j")

# Aggregates over one record per matrix row and one per matrix column. Entries containing a null
# are grouped separately under a null index.
_PROFILE_AGGREGATES = {
    "n_entries": "coalesce(sum(n) FILTER (WHERE is_row), 0)",
    "n_null": "coalesce(sum(n) FILTER (WHERE is_row AND idx IS NULL), 0)",
    "n_non_finite": "coalesce(sum(n_non_finite) FILTER (WHERE is_row), 0)",
    "n_zero": "coalesce(sum(n_zero) FILTER (WHERE is_row), 0)",
    "n_cells": "coalesce(sum(n_cells) FILTER (WHERE is_row), 0)",
    "n_rows": "count(idx) FILTER (WHERE is_row)",
    "n_columns": "count(idx) FILTER (WHERE NOT is_row)",
    "min_i": "min(idx) FILTER (WHERE is_row)",
    "max_i": "max(idx) FILTER (WHERE is_row)",
    "min_j": "min(idx) FILTER (WHERE NOT is_row)",
    "max_j": "max(idx) FILTER (WHERE NOT is_row)",
    "longest_row": "coalesce(max(n) FILTER (WHERE is_row AND idx IS NOT NULL), 0)",
    "longest_column": "coalesce(max(n) FILTER (WHERE NOT is_row AND idx IS NOT NULL), 0)",
    "frobenius": "sqrt(coalesce(sum(squares) FILTER (WHERE is_row), 0))",
}


def profile_matrices(matrices: Mapping[str, DataFrame]) -> DataFrame:
    """Profile raw entries, one row per matrix: index range, duplicates, data quality, skew and norm.

    All matrices share one aggregation pipeline: by cell, then by row or column, then by matrix.
    """
    entries = union_all(
        matrix.select(
            lit(name).alias("matrix"),
            *(when(is_complete(matrix), col(c)).alias(c) for c in ("i", "j", "v")),
        )
        for name, matrix in matrices.items()
    )
    cell_stats = union_all(
        subset.groupBy(*_CELL_KEYS).agg(
            count("*").alias("n"),
            count_if(~is_finite("v")).alias("n_non_finite"),
            count_if(col("v") == 0).alias("n_zero"),
            F.sum(when(is_finite("v"), col("v"))).alias("v"),
        )
        for subset in _partition_by_cell(entries)
    )
    axis_stats = (
        cell_stats.selectExpr("*", "stack(2, true, i, false, j) AS (is_row, idx)")
        .groupBy("matrix", "is_row", "idx")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "n_non_finite", "n_zero")),
            count("idx").alias("n_cells"),
            expr("sum(v * v)").alias("squares"),
        )
    )
    matrix_names = literal_frame(
        entries.sparkSession, [(name,) for name in matrices], "matrix string"
    )
    return (
        axis_stats.unionByName(matrix_names, allowMissingColumns=True)
        .groupBy("matrix")
        .agg(
            *(
                expr(aggregate).alias(name)
                for name, aggregate in _PROFILE_AGGREGATES.items()
            )
        )
    )


def _partition_by_cell(entries: DataFrame) -> list[DataFrame]:
    """Split entries into DataFrames with disjoint cells and a bounded number of cells per task.

    A file split can hold any number of cells, so entries are repartitioned before aggregation.
    Only the few hot keys skip the repartition and rely on map-side aggregation.
    """
    if is_broadcastable(entries):
        return [entries]
    hashed = entries.withColumn("_cell", xxhash64(*_CELL_KEYS))
    regular_entries, hot_entries = HotKeys.of(hashed, ["_cell"]).split(hashed)
    # Each entry can need four aggregation buffers: two for its cell, one each for row and column.
    n_partitions = partitions_for_entries(entries.sparkSession, 4 * entries.count())
    repartitioned = regular_entries.drop("_cell").repartition(n_partitions, *_CELL_KEYS)
    return [repartitioned] if hot_entries is None else [repartitioned, hot_entries]


def profile_shared_index(left: DataFrame, right: DataFrame) -> DataFrame:
    """Report each shared index's fraction of the product terms and whether it is unmatched."""
    counts = count_by_shared_index(left, right).withColumn(
        "n_terms", expr("n_left * n_right")
    )
    total_terms = counts.agg(expr("sum(double(n_terms))")).scalar()
    presence = (
        when(col("n_right") == 0, "left_only")
        .when(col("n_left") == 0, "right_only")
        .otherwise("both")
    )
    term_share = coalesce(try_divide("n_terms", total_terms), lit(0.0))
    return counts.withColumns({"term_share": term_share, "presence": presence})


def find_asymmetries(cells: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Return the pairs ``i < j`` whose values ``above`` and ``below`` the diagonal differ.

    A missing cell is reported as null and compared as 0. ``tolerance`` is relative to the larger
    magnitude.
    """
    pairs = (
        cells.filter("i <> j")
        .selectExpr("least(i, j) AS i", "greatest(i, j) AS j", "i < j AS is_above", "v")
        .groupBy("i", "j")
        .agg(
            expr("max(v) FILTER (WHERE is_above)").alias("above"),
            expr("max(v) FILTER (WHERE NOT is_above)").alias("below"),
        )
    )
    abs_diff = expr("abs(coalesce(above, 0) - coalesce(below, 0))")
    return pairs.filter(abs_diff > tolerance * greatest(F.abs("above"), F.abs("below")))


def margins(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the count and sum of the terms in each row and column of a finite product.

    Row totals are ``M @ (N @ 1)`` and column totals ``(1 @ M) @ N``, so the cost is linear in
    the operand size regardless of the number of terms.
    """
    row_margins = _row_margins(left, right).select(lit("row").alias("axis"), "*")
    column_margins = _row_margins(transpose(right), transpose(left))
    return row_margins.unionByName(column_margins.withColumn("axis", lit("column")))


def _row_margins(left: DataFrame, right: DataFrame) -> DataFrame:
    right_row_totals = right.groupBy(col("i").alias("j")).agg(
        count("*").alias("length"), F.sum("v").alias("row_total")
    )
    return (
        lookup(left, right_row_totals, ["j"])
        .groupBy(col("i").alias("idx"))
        .agg(
            F.sum("length").alias("n_terms"), expr("sum(v * row_total)").alias("total")
        )
    )
