"""Triangle counting and k-truss extraction for graphs with skewed degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    try_divide,
)

from warpweft.graphs.links import undirected_edges
from warpweft.operators.entries import add_transposed_entries
from warpweft.plans.lineage import MaterializedFrame, materialize
from warpweft.plans.skew import lookup, lookup_both_indices


def count_triangles(links: DataFrame) -> DataFrame:
    """Return the ``degree``, ``triangles`` and ``clustering`` coefficient of each linked node."""
    edges = materialize(undirected_edges(links))
    degrees = _degrees(edges)
    triangle_nodes = _list_triangles(edges, degrees).select(
        explode("corners").alias("i")
    )
    node_counts = degrees.join(triangle_nodes.groupBy("i").count(), "i", "left")
    n_triangles = coalesce("count", lit(0))
    clustering = try_divide(n_triangles, expr("double(degree) * (degree - 1) / 2"))
    return node_counts.select(
        "i",
        "degree",
        n_triangles.alias("triangles"),
        coalesce(clustering, lit(0.0)).alias("clustering"),
    )


def find_k_truss(links: DataFrame, k: int) -> DataFrame:
    """Return the maximal set of edges ``i < j`` with a ``support`` of at least ``k - 2`` triangles.

    Triangles and supports are materialized once and never rewritten. Each peeling round looks up
    the triangles of edges that just fell below the threshold and records them as lost support for
    their other edges. Only those records are shuffled and written, until their edge is removed.
    """
    if k < 3:
        raise ValueError("k must be at least 3")
    edges = materialize(undirected_edges(links))
    edge_keys = ["i", "j"]
    triangle_edges = materialize(
        _explode_triangle_edges(_list_triangles(edges, _degrees(edges)))
    )
    supports = materialize(
        triangle_edges.groupBy(*edge_keys).agg(count("*").alias("support"))
    )

    def find_low_support_edges(remaining: DataFrame) -> DataFrame:
        return remaining.filter(col("support") < k - 2).select(*edge_keys)

    def compute_remaining_support(lost_support: DataFrame, how: str) -> DataFrame:
        joined = supports.join(lost_support.groupBy(*edge_keys).count(), edge_keys, how)
        return joined.selectExpr(*edge_keys, "support - coalesce(count, 0) AS support")

    lost_support = MaterializedFrame(triangle_edges.limit(0))
    removed_edges = MaterializedFrame(edges.limit(0))
    with MaterializedFrame(find_low_support_edges(supports), n=count("*")) as to_remove:
        while to_remove["n"]:
            removed_edges.append(to_remove.frame)
            affected = lookup(
                triangle_edges, to_remove.frame, edge_keys, "left_semi"
            ).subtract(lost_support.frame)
            broken_triangles = affected.select(
                sort_array(array("i", "j", "apex")).alias("corners")
            )
            all_lost_support = lost_support.frame.unionByName(
                _explode_triangle_edges(broken_triangles.distinct())
            )
            lost_support.replace(
                all_lost_support.join(to_remove.frame, edge_keys, "left_anti")
            )
            to_remove.replace(
                find_low_support_edges(
                    compute_remaining_support(lost_support.frame, "inner")
                ),
                n=count("*"),
            )
    return compute_remaining_support(lost_support.frame, "left").join(
        removed_edges.frame, edge_keys, "left_anti"
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return materialize(
        add_transposed_entries(edges).groupBy("i").agg(count("*").alias("degree"))
    )


def _list_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return one row per triangle, with its three nodes sorted in ``corners``.

    Edges are oriented from lower to higher degree. Hubs then have almost no out-neighbours, and
    no out-degree exceeds ``sqrt(2 * n_edges)``, so the adjacency lists are short enough to
    intersect instead of enumerating all pairs of a node's neighbours.
    """
    oriented_edges = materialize(
        lookup_both_indices(edges, degrees).selectExpr(
            "if(degree_i <= degree_j, i, j) AS i", "if(degree_i <= degree_j, j, i) AS j"
        )
    )
    adjacency_lists = oriented_edges.groupBy("i").agg(collect_list("j").alias("onward"))
    triangles = lookup_both_indices(oriented_edges, adjacency_lists).select(
        "i", "j", explode(array_intersect("onward_i", "onward_j")).alias("apex")
    )
    return triangles.select(sort_array(array("i", "j", "apex")).alias("corners"))


def _explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    """Explode each triangle into three rows, each with an edge and its opposite node (``apex``)."""
    corners = triangles.selectExpr(
        "corners[0] AS a", "corners[1] AS b", "corners[2] AS c"
    )
    return corners.selectExpr("stack(3, a, b, c, a, c, b, b, c, a) AS (i, j, apex)")
