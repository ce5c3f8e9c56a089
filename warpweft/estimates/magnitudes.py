"""Magnitude quantiles, top-k cells and sparse approximation of a matrix product."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    xxhash64,
)

from warpweft.operators.product import multiply_cells
from warpweft.plans.lineage import (
    CompressedMaterializedFrame,
    materialize,
    scratch_tables,
    store_if_large,
)
from warpweft.plans.skew import lookup

# Magnitudes are binned on a log scale, eight bins per power of two, down to 2**-64 of the maximum.
# The cutoff bin is hashed into slots so that a large group of equal cells can be partially pruned.
_CLASSES_PER_OCTAVE = 8
_OCTAVES = 64
_SLOTS = 1024

# The fraction of the squared error budget available for pruning rows before multiplication, and
# an initial estimate of the ratio of squared row bounds to actual squared row norms.
_SHARE_FOR_ROWS, _USUAL_OVERESTIMATE = 0.25, 4


def magnitude_quantiles(
    cells: DataFrame, percents: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Return cell magnitude quantiles and ``n_cells``, with rank error at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    summary = cells.agg(
        percentile_approx(F.abs("v"), fractions, accuracy).alias("magnitude"),
        F.count("*").alias("n_cells"),
    )
    labelled = summary.filter("n_cells > 0").withColumn("pct", lit(list(percents)))
    return labelled.select(inline(arrays_zip("pct", "magnitude")), "n_cells")


def top_k_cells_by_magnitude(
    left: DataFrame, right: DataFrame, count: int
) -> DataFrame:
    """Return the exact top ``count`` non-zero cells of the product by magnitude.

    Magnitudes in row ``i`` are bounded by ``sum_k |M[i, k]| * max |N[k, :]|``. The rows with the
    highest bounds are multiplied first. Their ``count``-th largest magnitude sets a threshold,
    and rows whose bound is below it are pruned before multiplication.
    """
    left, right = materialize(left), materialize(right)
    row_max = right.groupBy(col("i").alias("j")).agg(F.max(F.abs("v")).alias("peak"))
    bounds = materialize(
        lookup(left, row_max, ["j"])
        .groupBy("i")
        .agg(expr("sum(abs(v) * peak)").alias("bound"))
    )

    def compute_top_cells(rows: DataFrame) -> DataFrame:
        cells = multiply_cells(
            lookup(left, rows.select("i"), ["i"], "left_semi"), right
        )
        return cells.filter("v <> 0").orderBy(F.abs("v").desc(), "i", "j").limit(count)

    candidates = compute_top_cells(bounds.orderBy(desc("bound"), "i").limit(count))
    n_candidates, min_magnitude = candidates.agg(
        F.count("*"), F.min(F.abs("v"))
    ).first()
    # Allow for rounding error: a bound and a cell may sum the same terms in different orders.
    threshold = min_magnitude * (1 - 1e-9) if n_candidates == count else 0.0
    return compute_top_cells(bounds.filter(col("bound") >= threshold))


def sparse_product(
    left: DataFrame, right: DataFrame, relative_error: float
) -> DataFrame:
    """Approximate the product by its largest cells, within ``relative_error`` in Frobenius norm.

    Low-norm rows are pruned before multiplication, and the remaining error budget is used to drop
    the smallest cells of the other rows. Both cutoffs come from histograms of squared values,
    which guarantees the error bound without sorting the cells. Retained cells are exact.
    """
    with scratch_tables():
        cells, hist, pruned_norm_bound = _multiply_heavy_rows(
            left, right, relative_error
        )
    budget = relative_error**2 * hist.total - (pruned_norm_bound / hist.unit) ** 2
    cutoff_bin, used_budget = hist.first_beyond(budget)

    slot = pmod(xxhash64("i", "j"), lit(_SLOTS))
    slot_energies = (
        cells.filter(hist.number == cutoff_bin).groupBy(slot).agg(hist.energy).collect()
    )
    cutoff_slot, _ = _find_cutoff_bin(sorted(slot_energies), budget - used_budget)
    return cells.filter(
        hist.number * _SLOTS + slot >= cutoff_bin * _SLOTS + cutoff_slot
    )


def _multiply_heavy_rows(
    left: DataFrame, right: DataFrame, relative_error: float
) -> tuple[DataFrame, _MagnitudeHistogram, float]:
    """Return the retained rows' non-zero cells, their histogram, and a norm bound for the rest.

    The norm of product row ``i`` is at most ``sum_k |M[i, k]| * ||N[k, :]||``. If the initial
    cutoff prunes too much relative to the computed norm, more rows are multiplied, which can only
    increase that norm.
    """
    left = materialize(left)
    right = materialize(right)
    # Fall back to a looser bound when squaring would overflow or underflow.
    norm_sql = """if(max(abs(v)) BETWEEN 1e-140 AND 1e140,
        sqrt(sum(v * v)), max(abs(v)) * sqrt(count(*))) AS norm"""
    norms = right.groupBy(col("i").alias("j")).agg(expr(norm_sql))
    bound = least(expr("sum(abs(v) * norm)"), lit(sys.float_info.max)).alias("v")
    bounds = materialize(lookup(left, norms, ["j"]).groupBy("i").agg(bound))
    row_hist = _MagnitudeHistogram(bounds)
    fraction = _SHARE_FOR_ROWS * relative_error**2
    cutoff, pruned_energy = row_hist.first_beyond(
        fraction * row_hist.total / _USUAL_OVERESTIMATE
    )
    binned = materialize(
        lookup(left, bounds.select("i", row_hist.number.alias("row_class")), ["i"])
    )
    row_bin = col("row_class")

    retained_rows = binned.filter(row_bin >= cutoff).drop("row_class")
    product = CompressedMaterializedFrame(
        multiply_cells(retained_rows, right).filter("v <> 0")
    )
    cell_hist = _MagnitudeHistogram(product.frame)
    if pruned_energy > (
        budget := fraction * cell_hist.total * (cell_hist.unit / row_hist.unit) ** 2
    ):
        new_cutoff, pruned_energy = row_hist.first_beyond(budget)
        extra_rows = binned.filter(row_bin.between(new_cutoff, cutoff - 1)).drop(
            "row_class"
        )
        product.append(
            multiply_cells(store_if_large(extra_rows), right).filter("v <> 0")
        )
        cell_hist = _MagnitudeHistogram(product.frame)
    return product.frame, cell_hist, math.sqrt(pruned_energy) * row_hist.unit


class _MagnitudeHistogram:
    """Energy (sum of squares) of materialized values ``v`` per magnitude bin.

    Values are normalized by the maximum magnitude, stored as ``unit``.
    """

    def __init__(self, values: DataFrame) -> None:
        self.unit = values.agg(F.max(F.abs("v"))).first()[0] or 1.0
        scaled = F.abs("v") / self.unit
        self.number = floor(
            greatest(log2(scaled), lit(-_OCTAVES)) * _CLASSES_PER_OCTAVE
        )
        self.energy = F.sum(scaled * scaled)
        self._energies = sorted(values.groupBy(self.number).agg(self.energy).collect())
        self.total = sum(energy for _, energy in self._energies)

    def first_beyond(self, budget: float) -> tuple[int, float]:
        return _find_cutoff_bin(self._energies, budget)


def _find_cutoff_bin(
    energies: Sequence[tuple[int, float]], budget: float
) -> tuple[int, float]:
    """Return the first bin where cumulative energy reaches ``budget``, and the energy before it."""
    next_bin, cumulative_energy = 0, 0.0
    for bin_id, energy in energies:
        if cumulative_energy + energy >= budget:
            return bin_id, cumulative_energy
        next_bin = bin_id + 1
        cumulative_energy = cumulative_energy + energy
    return next_bin, cumulative_energy
