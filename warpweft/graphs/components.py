"""Connected components: the independent diagonal blocks of a square matrix."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, when, xxhash64

from warpweft.graphs.links import undirected_edges
from warpweft.operators.entries import add_transposed_entries
from warpweft.plans.lineage import MaterializedFrame, materialize
from warpweft.plans.sizes import is_broadcastable
from warpweft.plans.skew import HotKeys, lookup, lookup_both_indices

# Pointer jumping assigns a node to its leader's leader, and so on. It only joins node tables and
# saves entire contraction rounds, which have to shuffle every edge.
_POINTER_JUMPS = 4


def find_components(links: DataFrame) -> DataFrame:
    """Label each linked node with its ``component`` (smallest member index) and ``n_members``.

    The graph is contracted until no edges remain (Boegeholz, Brand and Todor, "In-database
    connected component analysis"). Each round removes a constant fraction of the nodes, so the
    number of rounds is logarithmic even on a long path, and each runs on a smaller graph.
    """
    n_edges = count("*")
    levels = []
    with MaterializedFrame(undirected_edges(links), n_edges=n_edges) as edges:
        while edges["n_edges"] or not levels:
            with MaterializedFrame(
                _pick_leaders(edges.frame, seed=len(levels))
            ) as leaders:
                levels.append(
                    materialize(_compose_assignments([leaders.frame] * _POINTER_JUMPS))
                )
            cross_edges = lookup_both_indices(edges.frame, levels[-1]).filter(
                "leader_i <> leader_j"
            )
            contracted = undirected_edges(
                cross_edges.selectExpr("leader_i AS i", "leader_j AS j")
            )
            edges.replace(contracted, n_edges=n_edges)

    labels = materialize(_compose_assignments(levels))
    components = labels.groupBy("leader").agg(
        F.min("i").alias("component"), count("*").alias("n_members")
    )
    return lookup(labels, components, ["leader"]).select("i", "component", "n_members")


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: whichever of itself and its neighbours has the lowest hash."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_neighbours = (
        add_transposed_entries(edges)
        .groupBy("i")
        .agg(min_by("j", hash_node("j")).alias("j"))
    )
    leader = when(hash_node("j") < hash_node("i"), col("j")).otherwise(col("i"))
    return min_neighbours.select("i", leader.alias("leader"))


def _compose_assignments(assignments: list[DataFrame]) -> DataFrame:
    """Resolve each node's final leader by applying the assignments in order."""
    get_hot_leaders = cache(lambda leaders: HotKeys.of(leaders, ["leader"]))
    composed = assignments[-1]
    for parent_level, leaders in pairwise(reversed(assignments)):
        # ``composed`` has one row per row of ``parent_level``, so check the size of the latter.
        roots = composed.toDF("leader", "top")
        if is_broadcastable(parent_level):
            joined = leaders.join(broadcast(roots), "leader", "left")
        else:
            joined = get_hot_leaders(leaders).lookup(leaders, roots, "left")
        composed = joined.selectExpr("i", "coalesce(top, leader) AS leader")
    return composed
