"""Sinkhorn-Knopp matrix balancing: scale rows and columns towards unit sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warpweft.operators.dense import MatrixOperator
from warpweft.operators.entries import transpose
from warpweft.plans.lineage import (
    MaterializedFrame,
    materialize,
    split_steps_by_checkpoint,
)
from warpweft.plans.skew import lookup


def balance(cells: DataFrame, iterations: int) -> DataFrame:
    """Normalize the absolute values of the non-zero cells by row and column sums alternately.

    Iterations only update the row and column scaling factors. The cells are scaled once at the
    end and are not shuffled between iterations.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    magnitudes = materialize(
        cells.filter("v <> 0").select("i", "j", F.abs("v").alias("v"))
    )
    row_factors = MaterializedFrame(
        _reciprocal(magnitudes.groupBy("i").agg(F.sum("v").alias("v")))
    )
    with MatrixOperator(magnitudes) as matrix, MatrixOperator(
        transpose(magnitudes)
    ) as transposed:
        for steps in split_steps_by_checkpoint(iterations - 1, size=3):
            factors = row_factors.frame
            for _ in steps:
                factors = _reciprocal(
                    matrix.times(_reciprocal(transposed.times(factors)))
                )
            row_factors.replace(factors)
        col_factors = materialize(_reciprocal(transposed.times(row_factors.frame)))
    scaled = lookup(
        magnitudes, col_factors.selectExpr("i AS j", "v AS of_column"), ["j"]
    )
    scaled = lookup(
        scaled, row_factors.frame.selectExpr("i", "v AS of_row"), ["i"], like=magnitudes
    )
    return scaled.selectExpr("i", "j", "of_row * v * of_column AS v")


def _reciprocal(vector: DataFrame) -> DataFrame:
    return vector.selectExpr("i", "1 / v AS v")
