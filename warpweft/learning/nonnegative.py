"""Non-negative matrix factorization (NMF) by alternating non-negative least squares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr

from warpweft.functions.vectors import map_vectors, outer_product_sum, unpack_symmetric
from warpweft.operators.dense import MatrixOperator, block_to_cells, random_block
from warpweft.operators.entries import transpose
from warpweft.plans.lineage import (
    NotConvergedError,
    MaterializedFrame,
    materialize,
    union_all,
)

_COORDINATE_SWEEPS = 20


def factorize(
    cells: DataFrame,
    rank: int,
    tolerance: float = 0.01,
    max_iterations: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Approximate positive cells as ``W × H`` with non-negative factors. Missing cells are zero.

    Returns one ``weight`` per ``side``, ``idx`` and ``component``. Fitting one side needs only a
    sparse product and the other side's small Gram matrix, so zeros are never processed. Training
    stops when the relative increase in the explained sum of squares falls below ``tolerance``.
    """
    cells = materialize(cells)
    gram = outer_product_sum("vec", rank)
    row_factors = MaterializedFrame()
    column_factors = MaterializedFrame(
        _init_column_factors(cells, rank, seed), gram=gram
    )
    explained = 0.0
    with MatrixOperator(cells) as by_row, MatrixOperator(transpose(cells)) as by_column:
        for _ in range(max_iterations):
            row_factors.replace(_fit_side(by_row, column_factors, rank), gram=gram)
            column_factors.replace(_fit_side(by_column, row_factors, rank), gram=gram)
            # At a least-squares optimum, the explained sum of squares is the squared norm of W × H.
            grams = unpack_symmetric(
                [row_factors["gram"], column_factors["gram"]], rank
            )
            prev_explained, explained = explained, np.sum(grams[0] * grams[1])
            if explained <= prev_explained * (1 + tolerance):
                break
        else:
            raise NotConvergedError(
                f"the fit still improves after {max_iterations} iterations"
            )
    return union_all(
        block_to_cells(factors.frame).selectExpr(
            f"'{side}' AS side", "i AS idx", "j + 1 AS component", "v AS weight"
        )
        for side, factors in (("row", row_factors), ("column", column_factors))
    )


def _init_column_factors(cells: DataFrame, rank: int, seed: int) -> DataFrame:
    """Initialise each component on one of the largest-norm columns, plus small positive noise."""
    by_column = cells.groupBy(col("j").alias("i"))
    squared_norms = MaterializedFrame(
        by_column.agg(expr("sum(v * v)").alias("energy")), n=count("*")
    )
    top_columns = [
        row.i for row in squared_norms.frame.orderBy(desc("energy"), "i").take(rank)
    ]
    anchors = top_columns + [None] * (rank - len(top_columns))
    noise_scale = 0.1 / max(squared_norms["n"], 1) ** 0.5
    initial_weights = [
        col("i").eqNullSafe(anchor).cast("double")
        + noise_scale * F.abs(col("vec")[component])
        for component, anchor in enumerate(anchors)
    ]
    return random_block(squared_norms.frame, rank, seed).select(
        "i", array(*initial_weights).alias("vec")
    )


def _fit_side(
    matrix: MatrixOperator, fixed_factors: MaterializedFrame, rank: int
) -> DataFrame:
    """Solve for one side's non-negative factors, given ``fixed_factors`` and their Gram matrix."""
    gram = unpack_symmetric(fixed_factors["gram"], rank)

    def solve(rhs: np.ndarray) -> np.ndarray:
        factors = np.zeros_like(rhs)
        for _ in range(_COORDINATE_SWEEPS):
            for c in np.flatnonzero(gram.diagonal()):
                step = (rhs[:, c] - factors @ gram[c]) / gram[c, c]
                factors[:, c] = np.maximum(factors[:, c] + step, 0)
        return factors

    return matrix.times_block(fixed_factors.frame, rank).withColumn(
        "vec", map_vectors(solve, "vec", rank)
    )
