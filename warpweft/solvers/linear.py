"""Solver for sparse, diagonally dominant linear systems, which need not be symmetric."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from warpweft.functions.vectors import (
    linear_combination,
    outer_product_sum,
    unpack_symmetric,
)
from warpweft.operators.dense import MatrixOperator
from warpweft.plans.lineage import NotConvergedError, MaterializedFrame, materialize
from warpweft.plans.skew import lookup_both_indices

_SWEEPS_PER_CYCLE = 6


def solve_dominant(
    cells: DataFrame, rhs: DataFrame, tolerance: float = 1e-5, max_cycles: int = 2000
) -> DataFrame:
    """Solve ``S @ x = b`` on the strictly dominant rows, to a relative residual of ``tolerance``.

    The result has one row per index in ``cells``. Unknowns whose rows are not strictly diagonally
    dominant are ``pinned`` to 0, so the remaining system always has a unique solution.

    Each cycle runs several Jacobi sweeps in one query and applies the linear combination that
    minimizes the residual (restarted GMRES). If that stalls, it falls back to plain Jacobi sweeps,
    which converge on any strictly dominant system.
    """
    cells = materialize(cells)
    unknowns = MaterializedFrame(
        summarise_rows(cells).join(rhs.selectExpr("i", "v AS b"), "i", "left"),
        squares=expr("coalesce(sum(if(pinned, 0, b * b)), 0)"),
    )
    free_rows = unknowns.frame.filter("NOT pinned")
    submatrix = lookup_both_indices(cells, free_rows.select("i", "diagonal"))
    jacobi = materialize(
        submatrix.selectExpr("i", "j", "if(i = j, 0, -v / diagonal_j) AS v")
    )

    # In the state, v is the residual and y is the solution multiplied by the diagonal.
    state = free_rows.selectExpr("i", "coalesce(b, 0) AS v", "0D AS y")
    squared_norm = best_squared_norm = unknowns["squares"]
    # Reserve half the tolerance for rounding drift, since the residual is updated incrementally.
    target = (tolerance / 2) ** 2 * squared_norm
    gram = outer_product_sum("residuals", _SWEEPS_PER_CYCLE + 1)
    cycle_result = MaterializedFrame()
    with MatrixOperator(jacobi) as iteration_matrix:
        for _ in range(max_cycles):
            if squared_norm <= target:
                break
            cycle_result.replace(_sweep_residuals(state, iteration_matrix), gram=gram)
            weights = _sweep_weights(cycle_result["gram"], 0.98 * best_squared_norm)
            state = cycle_result.frame.select(
                "i",
                linear_combination("residuals", _residual_weights(weights)).alias("v"),
                (col("y") + linear_combination("residuals", weights)).alias("y"),
            )
            squared_norm = state.agg(expr("sum(v * v)")).first()[0]
            best_squared_norm = min(best_squared_norm, squared_norm)
    if not squared_norm <= target:
        raise NotConvergedError(
            f"the residual is still {squared_norm**0.5:g} after {max_cycles} cycles"
        )
    solution = unknowns.frame.join(state, "i", "left")
    return solution.selectExpr("i", "pinned", "if(pinned, 0D, y / diagonal) AS x")


def summarise_rows(cells: DataFrame) -> DataFrame:
    """Return each index's ``diagonal`` and whether it is ``pinned`` (not strictly dominant).

    An index that only appears as a column is treated as an empty row and is therefore pinned.
    """
    rows = cells.selectExpr(
        "stack(2, i, i = j, v, j, false, 0D) AS (i, on_diagonal, v)"
    )
    diagonal = expr("sum(if(on_diagonal, v, 0))")
    off_diagonal_sum = expr("sum(if(on_diagonal, 0, abs(v)))")
    return rows.groupBy("i").agg(
        diagonal.alias("diagonal"),
        (F.abs(diagonal) <= off_diagonal_sum).alias("pinned"),
    )


def _sweep_residuals(state: DataFrame, iteration_matrix: MatrixOperator) -> DataFrame:
    """Return ``y`` with the array of ``residuals`` after 0, 1, 2, ... Jacobi sweeps.

    The explicit zeros on the iteration matrix's diagonal carry each index's earlier values through
    the join, so the query plan is a linear chain that uses each intermediate result only once.
    """
    history = state.selectExpr("i", "y", "v AS r0")
    for sweep in range(_SWEEPS_PER_CYCLE):
        carry_exprs = [
            f"sum({name}) FILTER (WHERE i = j) AS {name}"
            for name in history.columns[1:]
        ]
        terms = iteration_matrix.join(history.withColumnRenamed("i", "j"))
        history = terms.groupBy("i").agg(
            *map(expr, [*carry_exprs, f"sum(v * r{sweep}) AS r{sweep + 1}"])
        )
    return history.select("i", "y", array(*history.columns[2:]).alias("residuals"))


def _sweep_weights(packed_gram: list[float], max_squared_norm: float) -> np.ndarray:
    """Return the least-squares weight for each sweep's correction.

    Falls back to all ones (plain Jacobi) unless the squared residual norm would drop below
    ``max_squared_norm``.
    """
    gram = unpack_symmetric(packed_gram, _SWEEPS_PER_CYCLE + 1)
    diff_op = -np.diff(np.eye(_SWEEPS_PER_CYCLE + 1), axis=0)
    weights = np.linalg.lstsq(
        diff_op @ gram @ diff_op.T, diff_op @ gram[0], rcond=1e-12
    )[0]
    coeffs = _residual_weights(weights)
    return (
        weights
        if coeffs @ gram @ coeffs < max_squared_norm
        else np.ones(_SWEEPS_PER_CYCLE)
    )


def _residual_weights(sweep_weights: np.ndarray) -> np.ndarray:
    """Express the residual after weighted sweeps as coefficients of the plain Jacobi residuals."""
    return -np.diff(np.r_[1.0, sweep_weights, 0.0])
