"""Matrix completion: fit low-rank factors to the observed cells by alternating least squares (ALS).

The normal equations of a row or column are sums over its cells. Each cell's contribution is several
times larger than its factor vector, so the vectors are shuffled and the contributions computed
afterwards. Only hot rows and columns are pre-aggregated before the shuffle, to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    stddev_pop,
)

from warpweft.functions.numbers import hashed_signs
from warpweft.functions.runs import Columns, Runs, sort_by
from warpweft.functions.vectors import (
    dot,
    from_matrix,
    map_vectors,
    outer_product_sum,
    unpack_symmetric,
    build_vector,
    weighted_sum,
)
from warpweft.operators.algebra import scale
from warpweft.operators.dense import BLOCK_SCHEMA, MatrixOperator
from warpweft.operators.entries import transpose
from warpweft.plans.bands import apply_in_bands, assign_band
from warpweft.plans.lineage import NotConvergedError, MaterializedFrame
from warpweft.plans.sizes import literal_frame, partitions_for_entries
from warpweft.plans.skew import HotKeys, lookup
from warpweft.sources.folders import Folder, writer_with_success_marker

_SUMMARY_SCHEMA = "unit double, typical_row array<double>, typical_column array<double>"

# Loss changes up to this fraction of the sum of squared values are floating-point noise.
_NOISE_LEVEL = 1e-12


def is_held_out(modulus: int = 10) -> Column:
    """Flag the cells whose ``i + j`` is divisible by ``modulus``, avoiding integer overflow."""
    return expr(f"(pmod(i, {modulus}) + pmod(j, {modulus})) % {modulus} = 0")


def fit_factors(
    cells: DataFrame,
    path: str,
    rank: int = 4,
    regularisation: float = 1.0,
    tolerance: float = 0.03,
    max_iterations: int = 200,
    seed: int = 0,
) -> None:
    """Fit row and column factors and write them under ``path``, which must not already exist.

    Values are scaled to unit variance. Factors are regularised towards row and column priors whose
    dot product is the global mean, rather than towards zero. Sparse rows therefore fall back to
    the column means, and the first factor acts as a bias term. Training stops when the relative
    decrease in regularised squared error falls below ``tolerance``.
    """
    spark = cells.sparkSession
    Folder(spark, path).require_absent()
    observed = MaterializedFrame(
        cells, mean=avg("v"), spread=stddev_pop("v"), n=count("*")
    )
    value_scale = observed["spread"] or 1.0
    mean = (observed["mean"] or 0.0) / value_scale
    scaled_cells = scale(observed.frame, 1 / value_scale)
    sum_squares = observed["n"] * (mean**2 + bool(observed["spread"]))
    row_prior = np.eye(rank)[0]
    column_prior = mean * row_prior

    # Initialise the first factor with column means; small random values break symmetry in the rest.
    first_factor = [f"(sum(v) + {mean!r}D) / (count(*) + 1)"]
    other_factors = [f"0.1D * {sign}" for sign in hashed_signs("i", rank - 1, seed)]
    initial_factors = (
        transpose(scaled_cells)
        .groupBy("i")
        .agg(build_vector(first_factor + other_factors).alias("vec"))
    )
    with (
        observed,
        _NormalEquations(scaled_cells, observed["n"]) as by_row,
        _NormalEquations(transpose(scaled_cells), observed["n"]) as by_column,
        MaterializedFrame() as row_factors,
        MaterializedFrame(initial_factors) as column_factors,
    ):
        loss, metrics = math.inf, {
            "explained": F.sum("explained"),
            "penalty": F.sum("penalty"),
        }
        for _ in range(max_iterations):
            row_factors.replace(
                _fit_side(by_row, column_factors.frame, row_prior, regularisation),
                **metrics,
            )
            fitted = _fit_side(
                by_column, row_factors.frame, column_prior, regularisation
            )
            column_factors.replace(fitted, **metrics)
            prev_loss, loss = loss, sum_squares - (column_factors["explained"] or 0) + (
                row_factors["penalty"] or 0
            )
            if prev_loss - loss <= tolerance * loss + _NOISE_LEVEL * sum_squares:
                break
        else:
            raise NotConvergedError(
                f"the fit still improves after {max_iterations} sweeps"
            )
        writer_with_success_marker(row_factors.frame.select("i", "vec")).parquet(
            f"{path}/rows"
        )
        writer_with_success_marker(column_factors.frame.select("i", "vec")).parquet(
            f"{path}/columns"
        )
    summary = [(value_scale, row_prior.tolist(), column_prior.tolist())]
    writer_with_success_marker(literal_frame(spark, summary, _SUMMARY_SCHEMA)).parquet(
        f"{path}/summary"
    )


def predict(coordinates: DataFrame, path: str) -> DataFrame:
    """Add a ``predicted`` column from stored factors, using priors for unseen rows and columns."""
    reader = coordinates.sparkSession.read
    summary = reader.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary")
    value_scale, row_prior, column_prior = summary.first()
    joined = coordinates
    for join_key, side, prior in (
        ("i", "rows", row_prior),
        ("j", "columns", column_prior),
    ):
        factors = (
            reader.schema(BLOCK_SCHEMA)
            .parquet(f"{path}/{side}")
            .toDF(join_key, f"vec_{join_key}")
        )
        joined = lookup(joined, factors, [join_key], "left", like=coordinates)
        joined = joined.withColumn(
            f"vec_{join_key}", coalesce(f"vec_{join_key}", lit(prior))
        )
    predicted = value_scale * dot("vec_i", "vec_j", len(row_prior))
    return joined.select(*coordinates.columns, predicted.alias("predicted"))


class _NormalEquations(MatrixOperator):
    """Builds per-row normal equations from ``n_cells`` stored cells, reused across iterations."""

    def __init__(self, cells: DataFrame, n_cells: int) -> None:
        super().__init__(cells)
        self._hot_rows = HotKeys.of(cells, ["i"])
        self._n_bands = partitions_for_entries(cells.sparkSession, n_cells)

    def sums(self, fixed_factors: DataFrame, rank: int) -> DataFrame:
        """Return the per-row ``sums`` of ``v × vec`` and of the outer products of ``vec``."""

        def sum_by_row(cells: Columns) -> Iterator[Columns]:
            cells = sort_by(cells, cells["i"])
            runs = Runs(cells["i"])
            vec = [cells[f"x{p}"] for p in range(rank)]
            row_sums = [runs.sums(cells["v"] * x) for x in vec]
            row_sums += [
                runs.sums(vec[p] * vec[q]) for p, q in zip(*np.triu_indices(rank))
            ]
            yield {
                "i": cells["i"][runs.starts],
                "sums": from_matrix(np.column_stack(row_sums)),
            }

        regular_cells, hot_cells = self._hot_rows.split(
            self.join(fixed_factors.selectExpr("i AS j", "vec"))
        )
        elements = (col("vec")[p].alias(f"x{p}") for p in range(rank))
        banded_cells = regular_cells.select(
            "i", "v", *elements, assign_band(self._n_bands, "i")
        )
        equations = apply_in_bands(
            sum_by_row, "i long, sums array<double>", self._n_bands, banded_cells
        )
        if hot_cells is None:
            return equations
        sums = concat(weighted_sum("v", "vec", rank), outer_product_sum("vec", rank))
        return equations.unionByName(hot_cells.groupBy("i").agg(sums.alias("sums")))


def _fit_side(
    matrix: _NormalEquations,
    fixed_factors: DataFrame,
    prior: np.ndarray,
    regularisation: float,
) -> DataFrame:
    """Solve a small ridge regression for each matrix row against ``fixed_factors``.

    A row's squared error plus its ``penalty`` equals its sum of squared values minus ``explained``.
    """
    rank = len(prior)

    def solve(sums: np.ndarray) -> np.ndarray:
        rhs = sums[:, :rank] + regularisation * prior
        grams = unpack_symmetric(sums[:, rank:], rank) + regularisation * np.eye(rank)
        vectors = np.linalg.solve(grams, rhs[..., None])[..., 0]
        explained = (vectors * rhs).sum(axis=1) - regularisation * prior @ prior
        penalty = regularisation * ((vectors - prior) ** 2).sum(axis=1)
        return np.column_stack([explained, penalty, vectors])

    equations = matrix.sums(fixed_factors, rank)
    solved = equations.withColumn(
        "fit", map_vectors(solve, "sums", rank * (rank + 3) // 2)
    )
    return solved.selectExpr(
        "i", f"slice(fit, 3, {rank}) AS vec", "fit[0] AS explained", "fit[1] AS penalty"
    )
