"""Sketches for product estimates and dimensionality reduction, with cost linear in input size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from warpweft.functions.numbers import hashed_signs
from warpweft.functions.runs import sum_by
from warpweft.functions.vectors import build_vector
from warpweft.operators.dense import mix_columns, principal_axes, triangular_factor
from warpweft.operators.entries import transpose
from warpweft.plans.bands import apply_in_bands, assign_band
from warpweft.plans.lineage import CompressedMaterializedFrame
from warpweft.plans.sizes import partitions_for_frame, partitions_for_entries
from warpweft.plans.skew import HotKeys, lookup


def estimate_row_sizes(
    left: DataFrame, right: DataFrame, precision: int = 10
) -> DataFrame:
    """Estimate the cell count of each product row, returning ``(i, est_cells)``.

    A product row's columns are the union of the columns of the right rows it joins to, so their
    HyperLogLog sketches are merged. The relative error is about ``1.04 / sqrt(2 ** precision)``,
    and lower for short rows.
    """
    right_sketches = right.groupBy(col("i").alias("k")).agg(
        hll_sketch_agg("j", precision).alias("columns")
    )
    joined = lookup(left.selectExpr("i", "j AS k"), right_sketches, ["k"])
    estimate = hll_sketch_estimate(hll_union_agg("columns"))
    return joined.groupBy("i").agg(estimate.alias("est_cells"))


def project_rows(entries: DataFrame, width: int, seed: int = 0) -> DataFrame:
    """Return a random sign projection ``(i, sketch)`` that approximately preserves row norms.

    Signs come from hash bits of the column index, so the projection matrix is never stored or
    joined. Entries are shuffled before being expanded to ``width`` values; only skewed rows need
    a salted two-stage aggregation.
    """
    return _signed_sums(entries, width, seed, math.sqrt(width))


def _signed_sums(
    entries: DataFrame, width: int, seed: int, divisor: float = 1.0
) -> DataFrame:
    entries = entries.select("i", "j", "v")
    hot_rows = HotKeys.of(entries, ["i"])
    group_keys = hot_rows.salted_keys
    sums = (
        f"sum(v * {sign}) / {divisor!r}D" for sign in hashed_signs("j", width, seed)
    )
    sketches = (
        hot_rows.salt(entries)
        .repartition(partitions_for_frame(entries), *group_keys)
        .groupBy(*group_keys)
        .agg(build_vector(sums).alias("sketch"))
    )
    if hot_rows.pieces is None:
        return sketches
    totals = build_vector(f"sum(sketch[{index}])" for index in range(width))
    return sketches.groupBy("i").agg(totals.alias("sketch"))


def estimate_frobenius(
    factors: Sequence[DataFrame], rank: int = 8, n_probes: int = 24, seed: int = 0
) -> float:
    """Estimate the Frobenius norm of a matrix product without forming it. Entries must be finite.

    The product is applied to random sign vectors, one factor at a time. Hot columns concentrate
    the norm in a few directions, where these probes have the highest variance. As in Hutch++
    (Meyer, Musco, Musco and Woodruff), ``rank`` probes identify that dominant subspace, a backward
    pass computes its contribution exactly, and another ``n_probes`` estimate the residual.
    """
    width = rank + n_probes
    # Scale at the end: dividing by a square root now would fill the mantissa of every intermediate.
    with CompressedMaterializedFrame(
        _signed_sums(factors[-1], width, seed).toDF("i", "vec")
    ) as block:
        for factor in reversed(factors[:-1]):
            block.replace(_multiply_wide_block(factor, block.frame, width))
        sketch = triangular_factor(block.frame, width)
        singular_values, axes = principal_axes(sketch[:, :rank])
        to_basis = np.vstack(
            [axes / singular_values, np.zeros((n_probes, len(singular_values)))]
        )
        basis = sketch @ to_basis
        samples = sketch[:, rank:]
        residual_norm = np.linalg.norm(samples - basis @ basis.T @ samples) / math.sqrt(
            n_probes
        )
        if not len(singular_values):
            return float(residual_norm)

        projected = mix_columns(block.frame, to_basis)
        for factor in factors:
            block.replace(projected)
            projected = _multiply_wide_block(
                transpose(factor), block.frame, len(singular_values)
            )
        sum_sq = (
            projected.select(explode("vec").alias("v"))
            .agg(expr("sum(v * v)"))
            .first()[0]
        )
    return math.hypot(math.sqrt(sum_sq), residual_norm)


def _multiply_wide_block(entries: DataFrame, block: DataFrame, width: int) -> DataFrame:
    """Multiply a sparse matrix by a wide dense block.

    The intermediate terms are much larger than the input entries, so they are summed in bands.
    """
    columns = [f"x{index}" for index in range(width)]
    sum_by_row = partial(sum_by, keys=["i"], values=columns)
    # Four doubles use as much space as one entry.
    n_bands = partitions_for_entries(
        entries.sparkSession, entries.count() * (width + 1) / 4
    )
    terms = lookup(entries, block.selectExpr("i AS j", "vec"), ["j"]).select(
        "i",
        *(expr(f"v * vec[{p}] AS {c}") for p, c in enumerate(columns)),
        assign_band(n_bands, "i"),
    )
    schema = ", ".join(["i long", *(f"{c} double" for c in columns)])
    sums = apply_in_bands(
        lambda rows: [sum_by_row(rows)], schema, n_bands, terms, combine=sum_by_row
    )
    return sums.select("i", build_vector(columns).alias("vec"))
