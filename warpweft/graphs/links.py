"""Build graph representations from the raw entries of a square matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt

from warpweft.operators.entries import (
    filter_finite_entries,
    add_transposed_entries,
    sum_cells,
)
from warpweft.plans.lineage import MaterializedFrame, materialize
from warpweft.plans.skew import lookup_both_indices


def link_entries(entries: DataFrame) -> DataFrame:
    """Filter to entries that are valid links: finite, positive and off-diagonal."""
    return filter_finite_entries(entries).filter("i <> j AND v > 0")


def weighted_links(entries: DataFrame) -> DataFrame:
    """Return one cell per link ``i -> j``, summing its entries into the weight ``v``."""
    return sum_cells(link_entries(entries))


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return the in-degree ``n_in`` and out-degree ``n_out`` of each linked node ``i``."""
    endpoints = links.selectExpr("stack(2, i, true, j, false) AS (i, leaves)").groupBy(
        "i"
    )
    return endpoints.agg(
        expr("count_if(NOT leaves) AS n_in"), expr("count_if(leaves) AS n_out")
    )


def undirected_edges(links: DataFrame) -> DataFrame:
    """Return the distinct pairs ``i < j`` that are linked in either direction."""
    return links.selectExpr("least(i, j) AS i", "greatest(i, j) AS j").distinct()


def with_self_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop of weight 1 for each node."""
    return links.select("i", "j", "v").unionByName(
        nodes.selectExpr("i", "i AS j", "1D AS v")
    )


def normalised_adjacency(links: DataFrame, regularisation: float = 0.0) -> DataFrame:
    """Materialize ``D^(-1/2) (A + A^T) D^(-1/2)``, which down-weights links to hubs.

    ``D`` holds each node's weighted degree plus ``regularisation`` times the mean weighted degree.
    """
    with MaterializedFrame(sum_cells(add_transposed_entries(links))) as symmetric:
        totals = symmetric.frame.groupBy("i").agg(F.sum("v").alias("total"))
        with MaterializedFrame(totals, mean=avg("total")) as degrees:
            regularised_degree = col("total") + regularisation * (
                degrees["mean"] or 0.0
            )
            sqrt_degrees = degrees.frame.select(
                "i", sqrt(regularised_degree).alias("root")
            )
            joined = lookup_both_indices(symmetric.frame, sqrt_degrees)
            return materialize(joined.selectExpr("i", "j", "v / root_i / root_j AS v"))
