"""Power iteration for the dominant eigenvector of a non-negative matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from warpweft.operators.algebra import scale
from warpweft.operators.dense import MatrixOperator
from warpweft.operators.entries import indices
from warpweft.plans.lineage import (
    MaterializedFrame,
    materialize,
    split_steps_by_checkpoint,
)


def power_iteration(cells: DataFrame, iterations: int) -> DataFrame:
    """Estimate the dominant eigenvector ``x`` of ``|cells|``, starting from a vector of ones.

    ``eigenvalue`` is the norm of the final product, whose input is a unit vector. Normalization
    does not affect the direction, so it is only applied at checkpoints. The matrix is divided by
    its largest value to prevent overflow between checkpoints.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    magnitudes = MaterializedFrame(
        cells.select("i", "j", F.abs("v").alias("v")), peak=F.max("v")
    )
    max_magnitude = magnitudes["peak"] or 1.0
    ones = materialize(indices(magnitudes.frame).withColumn("v", lit(1.0)))
    norm = expr("sqrt(coalesce(sum(v * v), 0))")

    vector, product = ones, MaterializedFrame()
    with MatrixOperator(scale(magnitudes.frame, 1 / max_magnitude)) as matrix:
        # Run the last iteration separately: the eigenvalue estimate needs a unit input vector.
        for steps in [*split_steps_by_checkpoint(iterations - 1), range(1)]:
            for _ in steps:
                vector = matrix.times(vector)
            product.replace(vector, norm=norm)
            vector = scale(product.frame, 1 / (product["norm"] or 1.0))
    padded = ones.select("i").join(vector, "i", "left")
    return padded.select(
        "i",
        coalesce("v", lit(0.0)).alias("x"),
        lit(product["norm"] * max_magnitude).alias("eigenvalue"),
    )
