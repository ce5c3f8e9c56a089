"""Masked matrix products, evaluated only at the given coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from warpweft.functions.vectors import dot
from warpweft.plans.lineage import materialize
from warpweft.plans.pairing import balanced_join
from warpweft.plans.skew import lookup, lookup_both_indices


def multiply_at(mask: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices of cells at the distinct coordinates ``(i, j)`` of ``mask``.

    Returns one row per coordinate; ``v`` is null where ``n_terms`` is 0. For each, the shorter of
    left row ``i`` and right column ``j`` is scanned and the other is probed. The cost of a hot row
    or column is therefore bounded by the shorter side, whereas the full product would join all
    its cells. The inputs are read several times and should be materialized.
    """
    tagged_cells = left.selectExpr(
        "true AS is_row", "i AS line", "j AS k", "v"
    ).unionByName(right.selectExpr("false AS is_row", "j AS line", "i AS k", "v"))
    cell_counts = tagged_cells.groupBy(col("line").alias("i")).agg(
        count_if("is_row").alias("row"), count_if(~col("is_row")).alias("column")
    )
    mask = mask.select("i", "j")
    scan_sides = materialize(
        lookup_both_indices(mask, materialize(cell_counts)).selectExpr(
            "i", "j", "row_i <= column_j AS is_row"
        )
    )
    scanned_cells = balanced_join(
        scan_sides.withColumn("line", expr("if(is_row, i, j)")),
        tagged_cells,
        ["is_row", "line"],
        together=["i", "j"],
    )
    probes = scanned_cells.selectExpr(
        "i", "j", "k", "v AS walked", "if(is_row, j, i) AS line", "NOT is_row AS is_row"
    )
    terms = lookup(probes, tagged_cells, ["is_row", "line", "k"]).selectExpr(
        "i", "j", "walked * v AS v"
    )
    return (
        terms.unionByName(mask, allowMissingColumns=True)
        .groupBy("i", "j")
        .agg(F.sum("v").alias("v"), count("v").alias("n_terms"))
    )


def multiply_dense_masked(cells: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Compute the ``dot`` product of dense rows ``i`` and ``j`` per cell, and scale ``v`` by it.

    Cells without a dense row for both indices are dropped.
    """
    scored = lookup_both_indices(cells, rows).withColumn(
        "dot", dot("vec_i", "vec_j", width)
    )
    return scored.select("i", "j", "dot", (col("v") * col("dot")).alias("v"))


def multiply_on_diagonal(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the diagonal ``(i, v)`` of a product of finite entries, with ``n_terms`` per element.

    Left cell ``(i, j)`` can only match right cell ``(j, i)``. A single aggregation therefore both
    sums duplicate entries and pairs the cells, and no index becomes a hot key.
    """
    operands = left.selectExpr("i", "j", "v AS mv").unionByName(
        right.selectExpr("j AS i", "i AS j", "v AS nv"), allowMissingColumns=True
    )
    terms = operands.groupBy("i", "j").agg(expr("sum(mv) * sum(nv)").alias("v"))
    matched_terms = terms.filter("v IS NOT NULL")
    return matched_terms.groupBy("i").agg(
        F.sum("v").alias("v"), count("*").alias("n_terms")
    )
