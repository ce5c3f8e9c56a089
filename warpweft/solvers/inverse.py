"""Sparse approximate inverse of a system matrix, which reduces a solve to a single product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from warpweft.plans.lineage import (
    NotConvergedError,
    MaterializedFrame,
    materialize,
    union_all,
)
from warpweft.plans.pairing import balanced_join
from warpweft.plans.skew import lookup, lookup_both_indices, with_totals
from warpweft.solvers.linear import summarise_rows
from warpweft.solvers.neighbourhoods import solve_rows_locally

# After this many steps, corrections use the current approximate inverse instead of the system rows.
_PLAIN_STEPS = 12

# A residual cell creates fill-in once it reaches this multiple of its row's mean absolute residual.
_CELL_BENEFIT_THRESHOLD = 0.75


def approximate_inverse(
    cells: DataFrame, tolerance: float = 0.1, max_steps: int = 200
) -> DataFrame:
    """Compute ``X`` such that each row of ``X @ F - I`` has an L1 norm within ``tolerance``.

    ``F`` is the matrix restricted to its strictly diagonally dominant rows. Each row of ``X``
    tracks its residual. A step moves the large residual cells into ``X``, which diagonal dominance
    guarantees will reduce the residual, and a row stops iterating as soon as it converges. Barely
    dominant rows would need thousands of such steps, so later steps use the rows of the current
    approximation instead of those of ``F``, as in Newton-Schulz iteration.

    Short rows are solved within a single task. Only long or slowly converging rows are shuffled
    at each step.
    """
    cells = materialize(cells)
    free_rows = materialize(
        summarise_rows(cells).filter("NOT pinned").select("i", "diagonal")
    )
    # With F's rows divided by their diagonal, x approximates the inverse and r is its residual.
    initial = materialize(
        lookup_both_indices(cells.filter("v <> 0"), free_rows).selectExpr(
            "i", "j", "double(i = j) AS x", "if(i = j, 0, -v / diagonal_i) AS r"
        )
    )
    abs_residual = F.abs("r")
    # Leave a margin for rounding drift, since the residual is updated rather than recomputed.
    threshold = tolerance * (1 - 1e-6)
    is_active = col("error") > threshold
    solved_locally = solve_rows_locally(
        initial, threshold, _CELL_BENEFIT_THRESHOLD, min(_PLAIN_STEPS, max_steps - 1)
    )
    rows = materialize(
        lookup(initial, solved_locally.filter("i = j").select("i"), ["i"], "left_anti")
    )
    converged = MaterializedFrame(initial.limit(0))
    with MaterializedFrame() as evaluated, MaterializedFrame() as corrected:
        for step in range(max_steps):
            with_errors = with_totals(
                rows, ["i"], error=F.sum(abs_residual), mean=avg(abs_residual)
            )
            evaluated.replace(with_errors, n_open=count_if(is_active))
            converged.append(evaluated.frame.filter(~is_active))
            all_converged = converged.frame.unionByName(solved_locally)
            if not evaluated["n_open"]:
                unscaled = lookup(
                    all_converged.filter("x <> 0"),
                    free_rows.withColumnRenamed("i", "j"),
                    ["j"],
                )
                return unscaled.selectExpr("i", "j", "x / diagonal AS v").filter(
                    "v <> 0"
                )
            active_rows = evaluated.frame.filter(is_active)
            current = all_converged.unionByName(active_rows.select(*initial.columns))
            corrected.replace(
                _correct_residuals(
                    active_rows, initial if step < _PLAIN_STEPS else current
                )
            )
            rows = corrected.frame
    raise NotConvergedError(
        f"some rows are not within {tolerance} after {max_steps} steps"
    )


def _correct_residuals(rows: DataFrame, approximation: DataFrame) -> DataFrame:
    """Replace each selected residual ``(i, k)`` with its value times ``approximation`` row ``k``."""
    is_selected = f"x <> 0 OR abs(r) >= {_CELL_BENEFIT_THRESHOLD} * mean"
    selected = rows.filter(f"r <> 0 AND ({is_selected})").selectExpr(
        "i", "j AS k", "r AS multiple"
    )
    pairs = balanced_join(
        selected, approximation.withColumnRenamed("i", "k"), ["k"], together=["i"]
    )
    parts = [
        rows.selectExpr("i", "j", "x", f"if({is_selected}, 0, r) AS r"),
        pairs.selectExpr("i", "j", "multiple * x AS x", "multiple * r AS r"),
    ]
    return (
        union_all(parts)
        .groupBy("i", "j")
        .agg(F.sum("x").alias("x"), F.sum("r").alias("r"))
    )
