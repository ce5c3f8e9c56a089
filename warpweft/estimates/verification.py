"""Verification of a matrix product without recomputing it (Freivalds' algorithm)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit

from warpweft.functions.numbers import hashed_uniform
from warpweft.plans.skew import lookup

# Assumed maximum rounding error from summation order, relative to the sum of the terms' absolute
# values. This is about 500 times the machine epsilon of a double.
_ROUNDOFF_TOLERANCE = 1e-13


def find_wrong_rows(
    product: DataFrame,
    left: DataFrame,
    right: DataFrame,
    tolerance: float = 1e-6,
    n_probes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return rows ``i`` where ``product`` differs from ``left @ right``. Entries must be finite.

    Compares ``product @ g`` with ``left @ (right @ g)`` for random vectors ``g``. If a cell's error
    exceeds ``tolerance * (1 + max magnitude in its row)``, each probe has at most a 10% chance of
    showing less than a tenth of that, so the false negative probability for the row is at most
    ``0.1 ** n_probes``. Rows that differ only due to summation order are not reported.
    """
    names = [f"probe_{index}" for index in range(n_probes)]
    probe_terms = [
        (col("v") * (2 * hashed_uniform("j", lit(name), seed=seed) - 1)).alias(name)
        for name in names
    ]
    sums = [F.sum(name).alias(name) for name in [*names, "size"]]

    right_rows = (
        right.select("i", *probe_terms, F.abs("v").alias("size"))
        .groupBy("i")
        .agg(*sums)
    )
    expected = lookup(left, right_rows.withColumnRenamed("i", "j"), ["j"]).selectExpr(
        "i",
        *(f"-v * {name} AS {name}" for name in names),
        "abs(v) * size AS size",
        "0D AS cell",
    )
    actual = product.select(
        "i", *probe_terms, F.abs("v").alias("size"), F.abs("v").alias("cell")
    )
    residuals = (
        actual.unionByName(expected)
        .groupBy("i")
        .agg(*sums, F.max("cell").alias("peak"))
    )
    threshold = greatest(
        0.1 * tolerance * (1 + col("peak")), _ROUNDOFF_TOLERANCE * col("size")
    )
    return residuals.filter(array_max(array(*map(F.abs, names))) > threshold).select(
        "i"
    )
