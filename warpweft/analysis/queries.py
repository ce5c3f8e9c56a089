"""Analysis queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.analysis import cells, columns, profiles
from warpweft.inputs import (
    read_operand_cells,
    read_operand_entries,
    read_cells,
    read_non_null_entries,
    read_links,
)
from warpweft.operators.entries import filter_finite_entries
from warpweft.plans.lineage import store_if_large
from warpweft.sources.tables import read_table
from warpweft.statements import (
    CELL_PRODUCT_SQL,
    LEFT_CELLS_SQL,
    LEFT_ENTRIES_SQL,
    LINKS_SQL,
    MESH_CELLS_SQL,
    RIGHT_CELLS_SQL,
    RIGHT_ENTRIES_SQL,
    cells_sql,
    non_null_entries_sql,
    finite_entries_sql,
    product_sql,
    terms_sql,
)

MATRIX_TABLES = ("left_entries", "right_entries", "link_entries", "mesh_entries")


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each matrix table: index range, duplicates, data quality, skew and norm."""
    tables = {name: read_table(spark, data_dir, name) for name in MATRIX_TABLES}
    return profiles.profile_matrices(tables)


MATRIX_PROFILE_SQL = " UNION ALL ".join(f"""(
    WITH e AS {non_null_entries_sql(name)}
    SELECT '{name}' AS matrix,
        (SELECT count(*) FROM {name}) AS n_entries,
        (SELECT count(*) FROM {name}) - count(*) AS n_null,
        count(*) FILTER (NOT isfinite(v)) AS n_non_finite,
        count(*) FILTER (v = 0) AS n_zero,
        count(DISTINCT (i, j)) AS n_cells,
        count(DISTINCT i) AS n_rows,
        count(DISTINCT j) AS n_columns,
        min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM e GROUP BY i)) AS longest_row,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM e GROUP BY j))
            AS longest_column,
        (SELECT sqrt(coalesce(sum(v * v), 0)) FROM {cells_sql(name)}) AS frobenius
    FROM e
    )""" for name in MATRIX_TABLES)


def shared_index_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product term counts and unmatched entries for each shared index."""
    return profiles.profile_shared_index(*read_operand_entries(spark, data_dir))


SHARED_INDEX_PROFILE_SQL = f"""
WITH counts AS (
    SELECT k, coalesce(m.n, 0) AS n_left, coalesce(n.n, 0) AS n_right
    FROM (SELECT j AS k, count(*) AS n FROM {LEFT_ENTRIES_SQL} GROUP BY j) m
    FULL JOIN (SELECT i AS k, count(*) AS n FROM {RIGHT_ENTRIES_SQL} GROUP BY i) n USING (k)
)
SELECT *, n_left * n_right AS n_terms,
    coalesce(n_left * n_right / nullif(sum(n_left * n_right) OVER (), 0), 0) AS term_share,
    CASE WHEN n_right = 0 THEN 'left_only' WHEN n_left = 0 THEN 'right_only' ELSE 'both' END
        AS presence
FROM counts
"""


def symmetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report asymmetries in the mesh matrix, which determine the applicable solvers."""
    return profiles.find_asymmetries(read_cells(spark, data_dir, "mesh_entries"))


SYMMETRY_REPORT_SQL = f"""
WITH s AS {MESH_CELLS_SQL}
SELECT i, j, above, below
FROM (SELECT i, j, v AS above FROM s WHERE i < j)
FULL JOIN (SELECT s.j AS i, s.i AS j, v AS below FROM s WHERE s.i > s.j) USING (i, j)
WHERE abs(coalesce(above, 0) - coalesce(below, 0)) > 1e-12 * greatest(abs(above), abs(below))
"""


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column totals as checksums for a product too large to store."""
    left, right = read_operand_entries(spark, data_dir)
    return profiles.margins(filter_finite_entries(left), filter_finite_entries(right))


PRODUCT_MARGINS_SQL = f"""
WITH terms AS {terms_sql(finite_entries_sql("left_entries"), finite_entries_sql("right_entries"))}
SELECT 'row' AS axis, i AS idx, count(*) AS n_terms, sum(v) AS total FROM terms GROUP BY i
UNION ALL SELECT 'column', j, count(*), sum(v) FROM terms GROUP BY j
"""


def product_cell_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product cell with its top contributing shared index and degree of cancellation."""
    return cells.explain_cells(*read_operand_cells(spark, data_dir))


PRODUCT_CELL_EXPLAIN_SQL = f"""
SELECT i, j, sum(t.v) AS v, sum(abs(t.v)) AS abs_sum, count(*) AS n_shared,
    first(k ORDER BY abs(t.v) DESC, k) AS main_k, first(t.v ORDER BY abs(t.v) DESC, k) AS main_term
FROM {terms_sql(LEFT_CELLS_SQL, RIGHT_CELLS_SQL)} t GROUP BY i, j
"""


def pruned_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, dropping cells below a quarter of their row's largest magnitude."""
    return cells.multiply_and_prune(*read_operand_cells(spark, data_dir), ratio=0.25)


PRUNED_PRODUCT_SQL = f"""
SELECT i, j, v FROM {CELL_PRODUCT_SQL}
QUALIFY v <> 0 AND abs(v) >= 0.25 * max(abs(v)) OVER (PARTITION BY i)
"""


def product_top_k_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cells of each product row."""
    return cells.multiply_top_k_per_row(*read_operand_cells(spark, data_dir), count=5)


PRODUCT_TOP_K_PER_ROW_SQL = f"""
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS INT) AS place, j, v
FROM {CELL_PRODUCT_SQL} QUALIFY place <= 5
"""


def unseen_column_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unseen columns for each left row, scored using the link matrix."""
    left = store_if_large(read_cells(spark, data_dir, "left_entries"))
    return cells.recommend_unseen(left, read_links(spark, data_dir), count=5)


UNSEEN_COLUMN_RECOMMENDATIONS_SQL = f"""
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS INT) AS place, j,
    v AS score
FROM {product_sql(LEFT_CELLS_SQL, LINKS_SQL)} ANTI JOIN {LEFT_CELLS_SQL} USING (i, j)
WHERE v > 0 QUALIFY place <= 5
"""


def column_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each left column by cosine similarity."""
    return columns.cosine_neighbours(
        read_cells(spark, data_dir, "left_entries"), count=5
    )


COLUMN_COSINE_NEIGHBOURS_SQL = f"""
WITH m AS (SELECT *, sqrt(sum(v * v) OVER (PARTITION BY j)) AS norm FROM {LEFT_CELLS_SQL}),
cosines AS (
    SELECT a.j, b.j AS neighbour, sum(a.v * b.v) / (a.norm * b.norm) AS cosine
    FROM m a JOIN m b ON a.i = b.i AND a.j <> b.j
    GROUP BY a.j, b.j, a.norm, b.norm HAVING sum(a.v * b.v) > 0
)
SELECT j,
    CAST(row_number() OVER (PARTITION BY j ORDER BY round(cosine, 9) DESC, neighbour) AS INT)
        AS place,
    neighbour, cosine
FROM cosines QUALIFY place <= 5
"""


def column_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and Jaccard index for pairs of left columns."""
    return columns.cooccurrence(read_non_null_entries(spark, data_dir, "left_entries"))


COLUMN_COOCCURRENCE_SQL = f"""
WITH pattern AS (
    SELECT *, count(*) OVER (PARTITION BY j) AS n
    FROM (SELECT DISTINCT i, j FROM {LEFT_ENTRIES_SQL})
)
SELECT a.j AS j1, b.j AS j2, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM pattern a JOIN pattern b ON a.i = b.i AND a.j < b.j
GROUP BY a.j, b.j, a.n, b.n HAVING count(*) >= 2
"""
