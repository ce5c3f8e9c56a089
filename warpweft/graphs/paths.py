"""Multi-source shortest distances and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from warpweft.operators.entries import indices
from warpweft.operators.product import join_cells
from warpweft.plans.lineage import CHECKPOINT_INTERVAL, MaterializedFrame, materialize
from warpweft.plans.skew import RepeatedLookup


def nearest_source_distances(steps: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest distance from any source to each reachable node, with no hop limit.

    ``steps`` are edges with positive lengths; duplicates are treated as parallel edges. Only nodes
    whose distance just decreased are expanded, and the search looks several hops ahead before
    rewriting the full distance table.
    """
    # Zero-length self-loops carry each node's distance through the look-ahead.
    self_loops = indices(steps).selectExpr("i", "i AS j", "0D AS v")
    edge_lengths = (
        steps.select("i", "j", "v")
        .union(self_loops)
        .groupBy("i", "j")
        .agg(F.min("v").alias("v"))
    )
    n_open = count_if("is_open")
    distances = MaterializedFrame(
        sources.selectExpr("i", "0D AS distance", "true AS is_open"), n_open=n_open
    )

    with RepeatedLookup(materialize(edge_lengths), ["i"]) as outgoing:
        while distances["n_open"]:
            frontier = distances.frame.filter("is_open")
            for _ in range(CHECKPOINT_INTERVAL):
                active_edges = outgoing.join(frontier).filter("is_open OR i = j")
                candidates = active_edges.selectExpr(
                    "j AS i", "distance + v AS distance", "i <> j AS is_open"
                )
                frontier = _select_shortest_paths(candidates)
            expanded = distances.frame.withColumn("is_open", lit(False))
            distances.replace(
                _select_shortest_paths(expanded.unionByName(frontier)), n_open=n_open
            )
    return distances.frame.select("i", "distance")


def _select_shortest_paths(candidates: DataFrame) -> DataFrame:
    """Keep each node's minimum distance, marked ``is_open`` unless it was already expanded."""
    min_expanded_distance = expr("min(distance) FILTER (WHERE NOT is_open)")
    return candidates.groupBy("i").agg(
        F.min("distance").alias("distance"),
        (~min_expanded_distance.eqNullSafe(F.min("distance"))).alias("is_open"),
    )


def reachable_within(links: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Return each ``(source_i, i)`` pair reachable within ``max_hops``, with its minimum ``hops``.

    All sources are searched at once: each hop multiplies the frontier by the link matrix.
    """
    links = materialize(links)
    visited = MaterializedFrame(sources.selectExpr("i", "i AS j", "0 AS v"))
    for hops in range(1, max_hops + 1):
        neighbours = join_cells(visited.frame.filter(col("v") == hops - 1), links)
        candidates = visited.frame.unionByName(
            neighbours.select("i", "j", lit(hops).alias("v"))
        )
        visited.replace(candidates.groupBy("i", "j").agg(F.min("v").alias("v")))
    return visited.frame.toDF("source_i", "i", "hops")
