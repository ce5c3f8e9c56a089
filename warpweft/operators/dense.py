"""Sparse matrices times vectors ``(i, v)`` and times tall dense blocks ``(i, vec)``.

Vectors and blocks have a row per index and stay distributed like any matrix. Only results of
``width × width`` numbers are ever collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from warpweft.functions.numbers import hashed_uniform
from warpweft.functions.vectors import from_matrix, map_vectors, to_matrix, weighted_sum
from warpweft.operators.product import merge_duplicates, merged_term
from warpweft.plans.sizes import is_broadcastable
from warpweft.plans.skew import RepeatedLookup, lookup

BLOCK_SCHEMA = "i long, vec array<double>"

# Tasks that merge the triangular factors of a large block's partitions.
_FACTOR_MERGE_TASKS = 32

# A direction this much weaker than the strongest is taken for floating-point noise.
_RANK_TOLERANCE = 1e-12


def filter_valid_rows(rows: DataFrame, width: int) -> DataFrame:
    """The rows ``(i, vals)`` with exactly ``width`` finite numbers, as a block of doubles."""
    checks = (f"abs(get(vals, {place})) < double('Infinity')" for place in range(width))
    usable = rows.filter(" AND ".join([f"size(vals) = {width}", *checks]))
    return usable.select("i", col("vals").cast("array<double>").alias("vec"))


def block_to_cells(block: DataFrame) -> DataFrame:
    """A block as cells, with the position in the vector as column ``j``."""
    return block.select("i", posexplode("vec").alias("j", "v"))


def random_block(index: DataFrame, width: int, seed: int) -> DataFrame:
    """A block of pseudo-random numbers between -1 and 1 for the indices ``i``."""
    return index.select("i", random_vector(width, seed).alias("vec"))


def random_vector(width: int, seed: int) -> Column:
    """The row of :func:`random_block` for the index in column ``i``."""
    draws = [
        2 * hashed_uniform("i", lit(place), seed=seed) - 1 for place in range(width)
    ]
    return array(*draws)


def add_blocks(first: DataFrame, second: DataFrame, width: int) -> DataFrame:
    """The sum of two blocks; an absent row counts as zeros."""
    return (
        first.unionByName(second)
        .groupBy("i")
        .agg(weighted_sum("1", "vec", width).alias("vec"))
    )


def multiply_vector(entries: DataFrame, vector: DataFrame) -> DataFrame:
    """A matrix times a vector, both of raw entries. A row that meets no element is absent."""
    elements = merge_duplicates(vector, ["i"]).withColumnsRenamed({"i": "j", "v": "x"})
    terms = lookup(entries, elements, ["j"])
    return terms.groupBy("i").agg(F.sum(merged_term("v", "x")).alias("v"))


def times_block(entries: DataFrame, block: DataFrame, width: int) -> DataFrame:
    """A matrix times a block. A term travels as one vector, not as ``width`` rows."""
    return _sum_rows(lookup(entries, block.selectExpr("i AS j", "vec"), ["j"]), width)


class MatrixOperator(RepeatedLookup):
    """Stored cells that a loop multiplies again and again; use it in a ``with`` block."""

    def __init__(self, cells: DataFrame) -> None:
        # With the filters that joins infer stated here, all steps of a query read the same plan
        # and can share one broadcast of a tiny matrix.
        indexed = cells.filter("i IS NOT NULL AND j IS NOT NULL")
        super().__init__(indexed.select("i", "j", "v"), ["j"])

    def times(self, vector: DataFrame) -> DataFrame:
        """The matrix times a vector that holds each index once."""
        terms = self.join(vector.selectExpr("i AS j", "v AS x"))
        return terms.groupBy("i").agg(expr("sum(v * x)").alias("v"))

    def times_block(self, block: DataFrame, width: int) -> DataFrame:
        """The matrix times a block."""
        return _sum_rows(self.join(block.selectExpr("i AS j", "vec")), width)


def mix_columns(block: DataFrame, weights: np.ndarray) -> DataFrame:
    """A block times a small local matrix."""
    mixed = map_vectors(lambda rows: rows @ weights, "vec", len(weights))
    return block.select("i", mixed.alias("vec"))


def triangular_factor(block: DataFrame, width: int) -> np.ndarray:
    """``R`` of the block's QR factorization, merged from that of each partition.

    ``R`` has the block's singular values and right singular vectors. The Gram matrix would give
    them too, but with half the digits.
    """

    def factor(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        merged = np.zeros((width, width))
        for batch in batches:
            merged = np.linalg.qr(
                np.vstack([merged, to_matrix(batch["vec"], width)]), mode="r"
            )
        return merged

    def factor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"vec": from_matrix(factor(batches))})

    factors = block.select("vec").mapInArrow(factor_rows, "vec array<double>")
    if not is_broadcastable(block):
        mergers = min(
            _FACTOR_MERGE_TASKS, block.sparkSession.sparkContext.defaultParallelism
        )
        factors = factors.repartition(mergers).mapInArrow(
            factor_rows, "vec array<double>"
        )
    return factor(factors.toArrow().to_batches())


def principal_axes(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A factor's singular values above noise, falling, and their right vectors as columns.

    Mixing a block's columns with ``axes / lengths`` makes them orthonormal.
    """
    _, lengths, axes = np.linalg.svd(factor, full_matrices=False)
    kept = lengths > _RANK_TOLERANCE * lengths[0]
    return lengths[kept], axes[kept].T


def _sum_rows(terms: DataFrame, width: int) -> DataFrame:
    return terms.groupBy("i").agg(weighted_sum("v", "vec", width).alias("vec"))
