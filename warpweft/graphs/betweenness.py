"""Betweenness centrality: the fraction of shortest paths that pass through each node."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from warpweft.estimates.recall import sample_rows
from warpweft.functions.runs import Columns, Runs, sort_by, sum_by, take
from warpweft.graphs.links import compute_degrees
from warpweft.plans.bands import apply_in_bands, assign_band
from warpweft.plans.lineage import (
    CompressedMaterializedFrame,
    MaterializedFrame,
    materialize,
    split_steps_by_checkpoint,
)
from warpweft.plans.sizes import partitions_for_entries
from warpweft.plans.skew import RepeatedLookup, lookup_both_indices

# Each node tracks the sources that have visited it in one bitmask (``bits``) per group of ``span``
# sources. Above this in-degree, the groups shrink and are spread across tasks to limit skew.
_WORD, _LINKS_OF_A_HUB = 64, 256

# Expected number of sources that traverse each link in one hop, used to size partitions.
_SOURCES_PER_HOP = 32

# A row is either the last link ``k -> j`` of shortest paths from source ``i``, or a visited bitmask.
# The first link of each ``(i, j)`` holds the total path count in ``paths``; the others hold 0.
_LEVEL_SCHEMA = "j long, span long, i long, k long, span_k long, n_out long, paths double, bits long"

# The dependency of source ``i`` on node ``j``, per shortest path. Rows with the sentinel source ID
# hold the betweenness accumulated so far.
_WORTH_SCHEMA = "j long, span long, i long, v double"
_ALL_SOURCES = -1


def betweenness(links: DataFrame, n_sources: int = 1024, seed: int = 0) -> DataFrame:
    """Estimate each linked node's betweenness ``score`` from ``n_sources`` sampled sources.

    Runs Brandes' algorithm for all sources at once: one sparse product per hop counts the
    shortest paths, then dependencies are propagated back along the same links. The estimate is
    unbiased, with a standard error of at most ``sqrt(score / n_sources)`` regardless of graph
    size, and is exact if the graph has at most ``n_sources`` nodes. Path length is unbounded.
    """
    links = materialize(links.select("i", "j").distinct())
    nodes = MaterializedFrame(
        compute_degrees(links), n=count("*"), n_links=F.sum("n_out")
    )
    span_expr = f"least(greatest({_WORD * _LINKS_OF_A_HUB} DIV greatest(n_in, 1), 1), {_WORD}) AS span"
    node_attrs = nodes.frame.selectExpr("i", span_expr, "n_out")
    sources = sample_rows(node_attrs, nodes["n"], n_sources, seed).withColumnRenamed(
        "i", "j"
    )
    # From here on, i is a zero-based source ID.
    source_id = row_number().over(Window.orderBy("j")).cast("long") - 1
    n_partitions = partitions_for_entries(
        links.sparkSession, (nodes["n_links"] or 0) * _SOURCES_PER_HOP
    )
    with ExitStack() as stack:
        enriched_links = stack.enter_context(
            MaterializedFrame(lookup_both_indices(links, node_attrs))
        ).frame.selectExpr(
            "i AS k", "span_i AS span_k", "j", "span_j AS span", "n_out_j AS n_out"
        )
        with RepeatedLookup(enriched_links, ["k"], n_partitions) as outgoing:
            levels = _build_bfs_levels(
                sources.withColumn("i", source_id), outgoing, stack
            )
        contributions = _shares(levels, nodes.frame)
    n = max(nodes["n"], 3)
    n_pairs = min(n_sources / n, 1) * (n - 1) * (n - 2)
    return contributions.groupBy("i").agg((F.sum("share") / n_pairs).alias("score"))


def _build_bfs_levels(
    sources: DataFrame, outgoing: RepeatedLookup, stack: ExitStack
) -> list[MaterializedFrame]:
    """Return one frame per BFS depth, holding the last links of shortest paths of that length."""
    metrics = {
        "most": F.max("paths"),
        "n_links": count("paths"),
        "n_next": expr("coalesce(sum(if(paths > 0, n_out, 0)), 0) + count(bits)"),
    }
    initial_frontier = sources.selectExpr(
        "*", "1D AS paths", "shiftleft(1L, int(i % span)) AS bits"
    )
    levels = []
    level = stack.enter_context(MaterializedFrame(initial_frontier, **metrics))
    while True:
        n_bands = partitions_for_entries(sources.sparkSession, level["n_next"])
        onward = outgoing.join(
            level.frame.filter("paths > 0").selectExpr("j AS k", "i", "paths")
        )
        reached = level.frame.filter("bits IS NOT NULL").select(
            "j", "span", "i", "bits"
        )
        banded_inputs = (_with_target_band(df, n_bands) for df in (onward, reached))
        next_level = apply_in_bands(
            _visit_new_nodes, _LEVEL_SCHEMA, n_bands, *banded_inputs
        )
        level = stack.enter_context(CompressedMaterializedFrame(next_level, **metrics))
        if level["most"] is None:
            return levels
        if level["most"] == math.inf:
            raise OverflowError(
                "two indices have more shortest paths than a double can count"
            )
        levels.append(level)


def _shares(levels: list[MaterializedFrame], nodes: DataFrame) -> DataFrame:
    """Return rows whose ``share`` values sum to each node's unnormalised betweenness."""
    dependencies = nodes.limit(0).selectExpr(
        "i AS j", "1L AS span", "0L AS i", "0D AS v"
    )
    checkpoint = CompressedMaterializedFrame()
    n_nodes = nodes.count()
    n_downstream_links = 0
    for steps in split_steps_by_checkpoint(len(levels)):
        for level in (levels[-step] for step in steps):
            n_rows = n_nodes + n_downstream_links + level["n_links"]
            n_downstream_links = level["n_links"]
            n_bands = partitions_for_entries(nodes.sparkSession, n_rows)
            last_links = level.frame.filter("paths IS NOT NULL").drop("n_out", "bits")
            banded_inputs = (
                _with_target_band(df, n_bands) for df in (last_links, dependencies)
            )
            dependencies = apply_in_bands(
                _backpropagate_dependencies, _WORTH_SCHEMA, n_bands, *banded_inputs
            )
        checkpoint.replace(dependencies)
        dependencies = checkpoint.frame
    contributions = dependencies.filter(col("i") == _ALL_SOURCES).selectExpr(
        "j AS i", "v AS share"
    )
    return contributions.unionByName(nodes.selectExpr("i", "0D AS share"))


def _with_target_band(df: DataFrame, n_bands: int) -> DataFrame:
    source_group = expr(f"if(span < {_WORD}, i DIV span, 0)")
    return df.select("*", assign_band(n_bands, col("j").cast("long"), source_group))


def _concat_sorted(first: Columns, second: Columns) -> Columns:
    """Concatenate two batches, zero-filling missing columns, and sort by ``j`` and ``i``."""
    rows = {
        name: np.concatenate(
            [
                batch.get(name, np.zeros_like(batch["j"], column.dtype))
                for batch in (first, second)
            ]
        )
        for name, column in (first | second).items()
    }
    return sort_by(rows, rows["j"], rows["i"])


def _visit_new_nodes(onward: Columns, reached: Columns) -> Iterator[Columns]:
    """Yield the updated visited bitmasks, then each source's links to newly visited nodes."""
    rows = _concat_sorted(onward, reached)
    source_group, bit_offset = np.divmod(rows["i"], rows["span"])
    mask_runs = Runs(rows["j"], source_group)
    visited_bits = np.bitwise_or.reduceat(rows.pop("bits"), mask_runs.starts)
    mask_keys = take(
        {"j": rows["j"], "span": rows["span"], "i": rows["i"] - bit_offset},
        mask_runs.starts,
    )
    incoming_bits = np.where(rows["paths"] > 0, 1 << bit_offset, 0)
    yield mask_keys | {
        "bits": visited_bits | np.bitwise_or.reduceat(incoming_bits, mask_runs.starts)
    }

    new_links = take(rows, (incoming_bits & ~visited_bits[mask_runs.number]) != 0)
    pair_runs = Runs(new_links["j"], new_links["i"])
    new_links["paths"] = np.where(
        pair_runs.is_first, pair_runs.totals(new_links["paths"]), 0.0
    )
    yield sort_by(new_links, new_links["j"], new_links["k"])


def _backpropagate_dependencies(
    last_links: Columns, worth: Columns
) -> Iterator[Columns]:
    """Accumulate one BFS level's betweenness and propagate its dependencies to predecessors."""
    rows = _concat_sorted(last_links, worth)
    pair_runs = Runs(rows["j"], rows["i"])
    path_counts = pair_runs.totals(rows["paths"])
    dependencies = pair_runs.totals(rows["v"])
    contributions = np.where(
        rows["i"] == _ALL_SOURCES, rows["v"], rows["paths"] * dependencies
    )
    node_totals = sum_by(
        take({"j": rows["j"], "v": contributions}, contributions != 0), ["j"], ["v"]
    )
    ones = np.ones_like(node_totals["j"])
    yield node_totals | {"span": _WORD * ones, "i": _ALL_SOURCES * ones}

    is_link = rows["span_k"] > 0
    predecessors = take(
        {"j": rows["k"], "span": rows["span_k"], "i": rows["i"]}, is_link
    )
    yield sum_by(
        predecessors | {"v": 1 / path_counts[is_link] + dependencies[is_link]},
        ["j", "i"],
        ["v"],
    )
