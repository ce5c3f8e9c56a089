"""Random walks on weighted links: transitions, smoothing, and global and personalised PageRank."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, xxhash64

from warpweft.functions.numbers import hashed_uniform
from warpweft.functions.runs import Columns, Runs, sum_by
from warpweft.graphs.links import compute_degrees, with_self_links
from warpweft.operators.algebra import scale
from warpweft.operators.dense import MatrixOperator
from warpweft.operators.entries import indices, normalise_rows, sum_cells, transpose
from warpweft.operators.product import multiply_cells
from warpweft.plans.bands import apply_in_bands, assign_band
from warpweft.plans.lineage import (
    CompressedMaterializedFrame,
    MaterializedFrame,
    materialize,
    split_steps_by_checkpoint,
    store_if_large,
    union_all,
)
from warpweft.plans.sizes import partitions_for_entries
from warpweft.plans.skew import RepeatedLookup, lookup, lookup_both_indices

_BUCKETS_PER_ROW = 32

# Salt a hub's links into groups of about this size, since every source may join to it at once.
_LINKS_PER_PART = 32


def two_step_probabilities(links: DataFrame) -> DataFrame:
    """Return two-step probabilities from ``i`` to ``j``; mass at dangling nodes is dropped."""
    transitions = materialize(normalise_rows(links))
    return multiply_cells(transitions, transitions).withColumnRenamed(
        "v", "probability"
    )


def smooth_vectors(
    links: DataFrame, block: DataFrame, width: int, hops: int
) -> DataFrame:
    """Replace each vector with the weighted mean over its outgoing links, ``hops`` times.

    Only nodes that have a vector are included, and each gets a self-loop of weight 1.
    """
    nodes = block.select("i")
    subgraph = materialize(
        with_self_links(lookup_both_indices(links, nodes, "left_semi"), nodes)
    )
    with MatrixOperator(materialize(normalise_rows(subgraph))) as mean_operator:
        for steps in split_steps_by_checkpoint(hops):
            for _ in steps:
                block = mean_operator.times_block(block, width)
            block = materialize(block)
    return block


def pagerank_scores(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's PageRank ``score`` after a fixed number of iterations from uniform scores.

    Mass lost to damping or dangling nodes is redistributed uniformly. It is measured while the
    product is materialized, so each iteration runs a single query.
    """
    transitions = materialize(normalise_rows(links))
    contributions = MaterializedFrame(
        indices(transitions).withColumn("v", lit(0.0)), n_nodes=count("*")
    )
    n_nodes = max(contributions["n_nodes"], 1)
    # Zero-weight self-loops keep nodes with no incoming links in the product.
    self_loops = contributions.frame.selectExpr("i", "i AS j", "v")
    scores = contributions.frame.withColumn("v", lit(1 / n_nodes))
    with MatrixOperator(
        materialize(transpose(transitions).unionByName(self_loops))
    ) as incoming:
        for _ in range(iterations):
            contributions.replace(
                scale(incoming.times(scores), damping), total=F.sum("v")
            )
            teleport_mass = (1 - (contributions["total"] or 0.0)) / n_nodes
            scores = contributions.frame.withColumn("v", col("v") + teleport_mass)
    return scores.toDF("i", "score")


def personalised_scores(
    links: DataFrame,
    sources: DataFrame,
    tolerance: float = 0.01,
    min_score: float = 0.001,
    damping: float = 0.85,
    seed: int = 0,
) -> DataFrame:
    """Estimate personalised PageRank for all sources at once.

    The walks form a matrix with one row per source, multiplied by the transitions at each step.
    Exact rows would become dense, so small probabilities are stochastically rounded to zero or a
    fixed threshold. This limits a row to about ``1 / threshold`` cells on any graph, with sampling
    noise well within ``tolerance``. The transitions are sparsified the same way, to avoid joining
    all of a hub's links for every source that reaches it.

    A walk that reaches a dangling node restarts at its source, which is equivalent to dropping
    the walk and renormalising each row at the end.
    """
    threshold = 3 * tolerance**2
    transitions = materialize(
        _sparsify_cells(normalise_rows(links), threshold, seed=f"{seed}/links")
    )
    degrees = materialize(compute_degrees(transitions).drop("n_in"))
    salt_expr = f"pmod(xxhash64(j), ceil(n_out_i / {_LINKS_PER_PART})) AS part"
    salted_transitions = lookup_both_indices(transitions, degrees).selectExpr(
        "i AS k", salt_expr, "j", "n_out_j AS n_out", "v AS chance"
    )
    source_degrees = lookup(sources.select("i"), degrees, ["i"], "left").fillna(
        0, "n_out"
    )
    n_terms = F.sum("n_out")
    frontier = MaterializedFrame(
        source_degrees.selectExpr("i", "i AS j", "1D AS v", "n_out"), n_terms=n_terms
    )
    walks = [frontier.frame]
    with RepeatedLookup(materialize(salted_transitions), ["k", "part"]) as outgoing:
        # After this many steps, the remaining probability mass is below the tolerance.
        for step in range(math.ceil(math.log(0.8 * tolerance, damping))):
            if not frontier["n_terms"]:
                break
            sampled = _apply_systematic_sampling(
                _advance_walks(frontier, outgoing, damping, threshold),
                threshold,
                f"{seed}/{step}",
            )
            frontier = CompressedMaterializedFrame(sampled, n_terms=n_terms)
            walks.append(frontier.frame)
    scores = normalise_rows(store_if_large(sum_cells(union_all(walks))))
    return scores.filter(col("v") >= min_score).toDF("source_i", "i", "score")


def _advance_walks(
    frontier: MaterializedFrame,
    outgoing: RepeatedLookup,
    damping: float,
    threshold: float,
) -> DataFrame:
    """Multiply the walks by the damped transitions and add cumulative sums for sampling.

    Each bucket (``strand``) of a row is aggregated and accumulated within a single task.
    """

    def aggregate_terms(terms: Columns) -> Iterator[Columns]:
        terms["v"] = terms["v"] * terms.pop("chance")
        cells = sum_by(terms, ["i", "strand", "j"], ["v"])
        cells["v"] *= damping
        inclusion_probs = np.fmin(cells["v"] / threshold, 1.0)
        buckets = Runs(cells["i"], cells["strand"])
        cumulative = np.cumsum(inclusion_probs)
        yield cells | {
            "so_far": cumulative
            - (cumulative - inclusion_probs)[buckets.starts][buckets.number]
        }

    salts_expr = f"explode(sequence(0L, ceil(n_out / {_LINKS_PER_PART}) - 1)) AS part"
    salted_frontier = frontier.frame.filter("n_out > 0").selectExpr(
        "i", "j AS k", "v", salts_expr
    )
    n_bands = partitions_for_entries(salted_frontier.sparkSession, frontier["n_terms"])
    joined = outgoing.join(salted_frontier).withColumn("strand", _column_bucket())
    terms = joined.drop("k", "part").select("*", assign_band(n_bands, "i", "strand"))
    schema = "i long, j long, v double, n_out long, strand long, so_far double"
    return apply_in_bands(aggregate_terms, schema, n_bands, terms)


def _sparsify_cells(cells: DataFrame, threshold: float, seed: str) -> DataFrame:
    """Round each cell below ``threshold`` up to it or drop the cell, using systematic sampling.

    A small cell is kept when the running total, from a random offset, crosses a multiple of the
    threshold. This preserves each cell's expected value and, unlike independent sampling, the row
    total. Rows are split into buckets (``strand``) so no window partition holds an entire row.
    """
    cumulative = F.sum(_inclusion_probability(threshold)).over(
        Window.partitionBy("i", "strand").orderBy("j")
    )
    bucketed = cells.withColumn("strand", _column_bucket())
    return _apply_systematic_sampling(
        bucketed.withColumn("so_far", cumulative), threshold, seed
    )


def _apply_systematic_sampling(
    cells: DataFrame, threshold: float, seed: str
) -> DataFrame:
    interval_end = hashed_uniform("i", "strand", seed=seed) + col("so_far")
    sampled = cells.filter(interval_end % 1 < _inclusion_probability(threshold)).drop(
        "strand", "so_far"
    )
    return sampled.withColumn("v", greatest("v", lit(threshold)))


def _column_bucket() -> Column:
    return pmod(xxhash64("j"), lit(_BUCKETS_PER_ROW))


def _inclusion_probability(threshold: float) -> Column:
    return least(col("v") / threshold, lit(1.0))
