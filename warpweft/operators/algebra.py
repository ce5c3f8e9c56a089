"""Compound matrix expressions and matrix products over other semirings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from warpweft.operators.entries import sum_cells
from warpweft.operators.product import count_terms, multiply_cells, join_cells_by_row
from warpweft.plans.lineage import materialize, store_if_large
from warpweft.plans.skew import lookup_both_indices


def multiply_chain(factors: Sequence[DataFrame]) -> DataFrame:
    """Multiply a chain of two or more matrices of cells.

    The adjacent pair with the fewest terms is multiplied first. Terms are counted rather than
    estimated from sizes, because one hot key can make the product of two small matrices expensive.
    """
    if len(factors) < 2:
        raise ValueError("a chain needs at least two matrices")
    chain = [materialize(factor) for factor in factors]
    while len(chain) > 2:
        costs = [count_terms(left, right) for left, right in pairwise(chain)]
        idx = costs.index(min(costs))
        chain[idx : idx + 2] = [materialize(multiply_cells(chain[idx], chain[idx + 1]))]
    return multiply_cells(*chain)


def power(cells: DataFrame, exponent: int) -> DataFrame:
    """Raise a matrix of cells to a positive power by repeated squaring, without pruning."""
    if exponent < 1:
        raise ValueError("the exponent must be at least 1")
    if exponent == 1:
        return cells
    if exponent % 2:
        return multiply_cells(materialize(power(cells, exponent - 1)), cells)
    half_power = materialize(power(cells, exponent // 2))
    return multiply_cells(half_power, half_power)


def scale(cells: DataFrame, factor: float) -> DataFrame:
    """Multiply every cell by a scalar."""
    return cells.withColumn("v", col("v") * factor)


def multiply_add(
    alpha: float, left: DataFrame, right: DataFrame, beta: float, addend: DataFrame
) -> DataFrame:
    """Compute ``alpha * left @ right + beta * addend`` over the union of both summands' cells."""
    return sum_cells(
        scale(multiply_cells(left, right), alpha).unionByName(scale(addend, beta))
    )


def min_plus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the min-plus product: the minimum two-hop path cost ``v`` for each cell.

    ``via`` is the smallest intermediate index that achieves this cost. Duplicate coordinates are
    parallel edges, so they are reduced to their minimum before the join.
    """
    deduplicated = (
        operand.groupBy("i", "j").agg(F.min("v").alias("v"))
        for operand in (left, right)
    )
    left, right = map(store_if_large, deduplicated)
    path = struct((col("mv") + col("nv")).alias("v"), col("k").alias("via"))
    shortest_paths = (
        join_cells_by_row(left, right).groupBy("i", "j").agg(F.min(path).alias("best"))
    )
    return shortest_paths.select("i", "j", "best.*")


def coarsen(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute the triple product ``P.T @ S @ P`` for an index-to-block mapping ``(i, block)``.

    ``P`` has a single 1 per row, so both products reduce to lookups with no multiplication.
    Cells with an unmapped index are dropped; ``n_cells`` counts the cells in each block pair.
    """
    return (
        lookup_both_indices(cells, blocks.select("i", "block"))
        .groupBy(col("block_i").alias("i"), col("block_j").alias("j"))
        .agg(F.sum("v").alias("v"), count("*").alias("n_cells"))
    )
