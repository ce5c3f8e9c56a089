"""Matrix decompositions: truncated SVD for sparse matrices and PCA for tall, dense matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct

from warpweft.functions.vectors import (
    linear_combination,
    outer_product_sum,
    unpack_symmetric,
    build_vector,
)
from warpweft.operators.dense import block_to_cells, principal_axes
from warpweft.operators.subspace import block_products
from warpweft.plans.lineage import NotConvergedError, materialize
from warpweft.plans.sizes import literal_frame

COMPONENT_SCHEMA = (
    "component int, variance double, mean array<double>, direction array<double>"
)
_LOADING_SCHEMA = "component int, j long, sigma double, loading double"
_SCORE_SCHEMA = "i long, component int, score double, variance double"


def singular_vectors(
    cells: DataFrame,
    rank: int,
    spare_directions: int = 8,
    tolerance: float = 0.002,
    max_iterations: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return the top singular values (``sigma``) and right vectors (one ``loading`` per column).

    Uses subspace iteration: a block of ``rank + spare_directions`` vectors is multiplied
    alternately by the matrix and its transpose until no requested singular value grows by more
    than the relative ``tolerance``. The left and right blocks stay distributed, and ``MᵀM`` is
    never formed. Fewer components are returned if the matrix rank is below ``rank``.
    """
    cells = materialize(cells)
    width = rank + spare_directions
    prev_estimates = np.zeros(0)
    with block_products(cells) as matrix:
        block = matrix.random_block(width, seed)
        for iteration in range(max_iterations):
            left_block = matrix.times_block(block, width)
            right_block = matrix.keep(
                matrix.transposed_times_block(left_block, width), width
            )
            eigenvalues, axes = principal_axes(
                matrix.triangular_factor(right_block, width)
            )
            if not len(eigenvalues):
                return literal_frame(cells.sparkSession, [], _LOADING_SCHEMA)
            block, width = matrix.mix_columns(right_block, axes / eigenvalues), len(
                eigenvalues
            )
            estimates = np.sqrt(eigenvalues[:rank])
            # The initial block is not orthonormal, so its estimates cannot indicate convergence.
            if iteration > 1 and np.all(
                estimates <= prev_estimates[: len(estimates)] * (1 + tolerance)
            ):
                break
            prev_estimates = estimates
        else:
            raise NotConvergedError(
                f"singular values still grow after {max_iterations} iterations"
            )
        left_block = matrix.times_block(block, width)
        sigmas, rotation = principal_axes(matrix.triangular_factor(left_block, width))
        top_vectors = matrix.mix_columns(
            right_block, axes / eigenvalues @ rotation[:, :rank]
        )
        loadings = block_to_cells(matrix.to_frame(top_vectors))
    return loadings.select(
        (col("j") + 1).alias("component"),
        col("i").alias("j"),
        get(lit(sigmas.tolist()), "j").alias("sigma"),
        col("v").alias("loading"),
    )


def fit_components(block: DataFrame, width: int, count: int) -> DataFrame:
    """Compute the top ``count`` principal components of a block, one row per component.

    Rows are centred before their outer products are summed, so a large mean causes no precision
    loss. Each direction's sign is chosen to make its largest-magnitude element positive. The result
    is empty if the block has fewer than two rows.
    """
    mean_expr = build_vector(f"avg(vec[{index}])" for index in range(width))
    n_rows, mean = block.agg(F.count("*"), mean_expr).first()
    components = []
    if n_rows >= 2:
        scatter = (
            _centre_block(block, mean).agg(outer_product_sum("vec", width)).first()[0]
        )
        variances, directions = np.linalg.eigh(
            unpack_symmetric(scatter, width) / (n_rows - 1)
        )
        for component in range(1, min(count, width) + 1):
            direction = directions[:, -component]
            direction = direction * np.sign(
                direction[np.abs(direction).round(12).argmax()]
            )
            variance = max(float(variances[-component]), 0.0)
            components.append((component, variance, mean, direction.tolist()))
    return literal_frame(block.sparkSession, components, COMPONENT_SCHEMA)


def component_scores(block: DataFrame, components: DataFrame) -> DataFrame:
    """Return every row's ``score`` on each component from :func:`fit_components`."""
    model = components.collect()
    if not model:
        return literal_frame(block.sparkSession, [], _SCORE_SCHEMA)
    scores = [
        struct(
            lit(row.component).alias("component"),
            linear_combination("vec", row.direction).alias("score"),
            lit(row.variance).alias("variance"),
        )
        for row in model
    ]
    return _centre_block(block, model[0].mean).select("i", inline(array(*scores)))


def _centre_block(block: DataFrame, mean: list[float]) -> DataFrame:
    centred = array(
        *(col("vec")[index] - column_mean for index, column_mean in enumerate(mean))
    )
    return block.select("i", centred.alias("vec"))
