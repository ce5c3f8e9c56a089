"""Markov clustering (MCL): alternate expansion (matrix square) and inflation (element-wise square)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from warpweft.functions.numbers import to_fixed_point
from warpweft.functions.runs import Columns, Runs, take
from warpweft.graphs.links import with_self_links
from warpweft.operators.entries import indices, normalise_rows
from warpweft.operators.product import (
    choose_band_count,
    multiply_with_hot_rows,
    multiply_in_bands,
)
from warpweft.plans.bands import assign_band
from warpweft.plans.lineage import MaterializedFrame, materialize
from warpweft.plans.ordering import top_n_per_group
from warpweft.plans.sizes import literal_frame
from warpweft.plans.skew import sample_keys

# ``kin`` is the MinHash of a row's column indices, so rows with similar columns tend to share it.
_FLOW_SCHEMA = "i long, j long, v double, kin long"
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# A MinHash group that would fill more than this fraction of a band is salted across several bands.
_BAND_LOAD_FRACTION = 1 / 8


def markov_clusters(
    links: DataFrame, iterations: int = 6, prune_ratio: float = 0.01
) -> DataFrame:
    """Return the ``attractor`` that receives the largest ``flow`` from each linked node.

    Nodes with the same attractor form a cluster. Each iteration prunes cells below
    ``prune_ratio`` times their row's maximum to keep the matrix sparse.
    """
    links = materialize(links)
    flows = MaterializedFrame(normalise_rows(with_self_links(links, indices(links))))
    for _ in range(iterations):
        flows.replace(_expand_and_inflate(flows.frame, prune_ratio))
    top_flows = top_n_per_group(
        flows.frame, ["i"], [to_fixed_point(col("v")).desc(), "j"], 1
    )
    return top_flows.selectExpr("i", "j AS attractor", "v AS flow")


def _expand_and_inflate(flows: DataFrame, prune_ratio: float) -> DataFrame:
    cells = flows.select("i", "j", "v")
    if n_bands := choose_band_count(cells, cells):
        left = (
            _colocate_similar_rows(flows, n_bands) if "kin" in flows.columns else cells
        )
        inflate = partial(_inflate_rows, prune_ratio=prune_ratio)
        return multiply_in_bands(left, cells, n_bands, inflate, _FLOW_SCHEMA)
    expanded, hot_rows = multiply_with_hot_rows(cells, cells)
    inflated = hot_rows.with_totals(
        expanded.selectExpr("i", "j", "v * v AS v"), peak=F.max("v")
    )
    pruned = inflated.filter(
        to_fixed_point(expr("v / peak")) >= to_fixed_point(lit(prune_ratio))
    )
    return hot_rows.with_totals(pruned, total=F.sum("v")).selectExpr(
        "i", "j", "v / total AS v"
    )


def _colocate_similar_rows(flows: DataFrame, n_bands: int) -> DataFrame:
    """Assign rows to bands by MinHash (``kin``), salting oversized groups.

    Similar rows join to the same rows, whose duplicates compress well. The group loads sum to the
    total, so at most a few groups per band are oversized and collected to the driver.
    """
    sample, _ = sample_keys(flows, ["kin", "j"])
    row_lengths = flows.groupBy(col("i").alias("j")).count()
    loads = (
        sample.join(row_lengths.hint("merge"), "j")
        .groupBy("kin")
        .agg(F.sum("count").alias("load"))
    )
    band_fraction = col("load") / loads.agg(F.sum("load")).scalar() * n_bands
    skewed_groups = loads.select(
        "kin", ceil(band_fraction / _BAND_LOAD_FRACTION).alias("parts")
    ).filter("parts > 1")
    salt_counts = broadcast(
        literal_frame(flows.sparkSession, skewed_groups.collect(), skewed_groups.schema)
    )
    salt = pmod(xxhash64("i"), coalesce("parts", lit(1)))
    return flows.join(salt_counts, "kin", "left").select(
        "i", "j", "v", assign_band(n_bands, "kin", salt)
    )


def _inflate_rows(cells: Columns, prune_ratio: float) -> Columns:
    """Square, prune and normalise complete rows within the task that aggregated them."""
    row_runs = Runs(cells["i"])
    squares = cells["v"] * cells["v"]
    ratios = squares / np.maximum.reduceat(squares, row_runs.starts)[row_runs.number]
    below_threshold = np.floor(ratios * 1e9 + 0.5) < np.floor(prune_ratio * 1e9 + 0.5)
    pruned = take(cells | {"v": squares}, ~below_threshold & ~np.isnan(ratios))
    row_runs = Runs(pruned["i"])
    hashes = ((pruned["j"] + 1).view(np.uint64) * _HASH_FACTOR >> np.uint64(32)).astype(
        np.int64
    )
    min_hashes = np.minimum.reduceat(hashes, row_runs.starts)[row_runs.number]
    return pruned | {"v": pruned["v"] / row_runs.totals(pruned["v"]), "kin": min_hashes}
