"""Queries that run the graph algorithms on the link matrix in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.graphs import betweenness, components, flow, paths, triangles, walks
from warpweft.inputs import (
    DENSE_WIDTH,
    read_dense_block,
    read_link_entries,
    read_links,
    read_sources,
)
from warpweft.operators.dense import block_to_cells
from warpweft.statements import DENSE_CELLS_SQL, LINKS_SQL, product_sql


def _normalised_sql(cells: str) -> str:
    return f"(SELECT i, j, v / sum(v) OVER (PARTITION BY i) AS v FROM {cells})"


_NODES_SQL = f"(SELECT DISTINCT unnest([i, j]) AS i FROM {LINKS_SQL})"


def two_step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-step transition probabilities."""
    return walks.two_step_probabilities(read_links(spark, data_dir))


TWO_STEP_TRANSITIONS_SQL = f"""
WITH t AS {_normalised_sql(LINKS_SQL)} SELECT i, j, v AS probability FROM {product_sql("t", "t")}
"""


def feature_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the dense feature vectors over two hops of the graph."""
    block = read_dense_block(spark, data_dir)
    return block_to_cells(
        walks.smooth_vectors(read_links(spark, data_dir), block, DENSE_WIDTH, 2)
    )


FEATURE_PROPAGATION_SQL = f"""
WITH d AS {DENSE_CELLS_SQL}, weights AS (
    FROM {LINKS_SQL} WHERE i IN (SELECT i FROM d) AND j IN (SELECT i FROM d)
    UNION ALL SELECT DISTINCT i, i, 1 FROM d
), t AS {_normalised_sql("weights")}
SELECT i, j, v FROM {product_sql("t", product_sql("t", "d"))}
"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each linked node after 20 iterations."""
    return walks.pagerank_scores(
        read_links(spark, data_dir), iterations=20, damping=0.85
    )


PAGERANK_SQL = (
    f"""WITH t AS MATERIALIZED {_normalised_sql(LINKS_SQL)},
    x0 AS MATERIALIZED (SELECT i, 1 / count(*) OVER () AS score FROM {_NODES_SQL})"""
    + "".join(f""", x{step + 1} AS MATERIALIZED (
        SELECT i, 0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM x{step} ANTI JOIN t USING (i)
        ) / count(*) OVER ()) AS score
        FROM x0 LEFT JOIN (
            SELECT j AS i, sum(score * v) AS received FROM x{step} JOIN t USING (i) GROUP BY j
        ) USING (i))""" for step in range(20))
    + " SELECT i, score FROM x20"
)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate personalised PageRank for every source, with a tolerance of 0.01."""
    return walks.personalised_scores(
        read_links(spark, data_dir), read_sources(spark, data_dir)
    )


def shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable node's distance from the nearest source, using entries as edge lengths."""
    edges = read_link_entries(spark, data_dir)
    return paths.nearest_source_distances(edges, read_sources(spark, data_dir))


def source_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes reachable from each source within four hops."""
    return paths.reachable_within(
        read_links(spark, data_dir), read_sources(spark, data_dir), 4
    )


SOURCE_REACHABILITY_SQL = f"""
WITH RECURSIVE links AS {LINKS_SQL}, reached (source_i, i, hops) AS (
    SELECT i, i, 0 FROM index_info WHERE is_source
    UNION SELECT source_i, j, hops + 1 FROM reached JOIN links USING (i) WHERE hops < 4
)
SELECT source_i, i, min(hops) AS hops FROM reached GROUP BY source_i, i
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected component of each linked node."""
    return components.find_components(read_link_entries(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangle count and clustering coefficient of each linked node."""
    return triangles.count_triangles(read_link_entries(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH e AS (SELECT i, j FROM {LINKS_SQL} UNION SELECT j, i FROM {LINKS_SQL}),
corners AS (
    SELECT unnest([a.i, a.j, b.j]) AS i
    FROM e a JOIN e b ON a.j = b.i JOIN e c ON c.i = a.i AND c.j = b.j
    WHERE a.i < a.j AND b.i < b.j
)
SELECT i, degree, coalesce(n, 0) AS triangles,
    if(degree = 1, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM (SELECT i, count(*) AS degree FROM e GROUP BY i)
LEFT JOIN (SELECT i, count(*) AS n FROM corners GROUP BY i) USING (i)
"""


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-truss: the maximal subgraph in which every edge is in at least two triangles."""
    return triangles.find_k_truss(read_link_entries(spark, data_dir), k=4)


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of shortest paths that pass through each linked node."""
    return betweenness.betweenness(read_link_entries(spark, data_dir))


def markov_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attractor of each linked node after six iterations of Markov clustering."""
    return flow.markov_clusters(
        read_links(spark, data_dir), iterations=6, prune_ratio=0.01
    )


MARKOV_CLUSTERING_SQL = (
    f"""WITH weights AS (FROM {LINKS_SQL} UNION ALL SELECT i, i, 1 FROM {_NODES_SQL}),
    t0 AS MATERIALIZED {_normalised_sql("weights")}"""
    + "".join(
        f""", kept{step} AS (
        FROM (SELECT i, j, v * v AS v FROM {product_sql(f"t{step}", f"t{step}")})
        QUALIFY round(v / max(v) OVER (PARTITION BY i), 9) >= 0.01
        ), t{step + 1} AS MATERIALIZED {_normalised_sql(f"kept{step}")}"""
        for step in range(6)
    )
    + """ SELECT i, j AS attractor, v AS flow FROM t6
    QUALIFY row_number() OVER (PARTITION BY i ORDER BY round(v, 9) DESC, j) = 1"""
)
