"""Helpers for short dense vectors stored in fixed-width ``array<double>`` columns.

Expressions are unrolled per element. Unlike ``transform`` and ``aggregate``, this form supports
whole-stage code generation and partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr


def build_vector(elements: Iterable[str]) -> Column:
    """Build a vector column from one SQL expression per element."""
    return expr(f"CAST(array({', '.join(elements)}) AS array<double>)")


def dot(left: str, right: str, width: int) -> Column:
    """Return the inner product of two vector columns."""
    return expr(" + ".join(f"{left}[{p}] * {right}[{p}]" for p in range(width)))


def linear_combination(vector: str, weights: Iterable[float]) -> Column:
    """Return the inner product of a vector column's leading elements with constant weights."""
    return expr(
        " + ".join(f"{vector}[{p}] * {float(w)!r}D" for p, w in enumerate(weights))
    )


def weighted_sum(weight: str, vector: str, width: int) -> Column:
    """Build an aggregate expression that sums ``weight * vector``."""
    return build_vector(f"sum({weight} * {vector}[{p}])" for p in range(width))


def outer_product_sum(vector: str, width: int) -> Column:
    """Build an aggregate expression that sums the upper triangle of ``outer(vector, vector)``."""
    pairs = zip(*np.triu_indices(width))
    return build_vector(
        f"coalesce(sum({vector}[{p}] * {vector}[{q}]), 0)" for p, q in pairs
    )


def unpack_symmetric(triangles: np.ndarray, width: int) -> np.ndarray:
    """Expand the upper triangles from :func:`outer_product_sum` into full symmetric matrices."""
    indices = np.zeros((width, width), dtype=int)
    indices[np.triu_indices(width)] = np.arange(width * (width + 1) // 2)
    return np.asarray(triangles)[..., np.maximum(indices, indices.T)]


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of vectors to a NumPy matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a NumPy matrix to an Arrow array of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(
    kernel: Callable[[np.ndarray], np.ndarray], vector: Column | str, width: int
) -> Column:
    """Apply a matrix-to-matrix NumPy function to a vector column in Arrow batches."""

    @arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        return from_matrix(kernel(to_matrix(vectors, width)))

    return apply(vector)
