"""Queries that apply the matrix product operators to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warpweft.inputs import (
    DENSE_WIDTH,
    read_operand_cells,
    read_operand_entries,
    read_cells,
    read_non_null_entries,
    read_dense_block,
)
from warpweft.operators import algebra, alignment, dense, gram, masked, product
from warpweft.operators.entries import (
    as_entries,
    sum_and_count_entries,
    filter_finite_entries,
    transpose,
)
from warpweft.plans.lineage import materialize, new_checkpoint_path, store_if_large
from warpweft.sources.folders import writer_with_success_marker
from warpweft.sources.tables import read_table
from warpweft.statements import (
    DENSE_CELLS_SQL,
    LEFT_CELLS_SQL,
    LEFT_ENTRIES_SQL,
    LINK_CELLS_SQL,
    MESH_CELLS_SQL,
    RIGHT_CELLS_SQL,
    RIGHT_ENTRIES_SQL,
    non_null_entries_sql,
    finite_entries_sql,
    product_sql,
    terms_sql,
)


def returned_goods_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply returned quantities (supplier by order) by non-returned ones (order by part)."""
    line_items = read_table(spark, data_dir, "lineitem")
    returned = line_items.filter("l_returnflag = 'R'")
    not_returned = line_items.filter("l_returnflag <> 'R'")
    return product.multiply(
        as_entries(returned, "l_suppkey", "l_orderkey", "l_quantity", skip_nulls=True),
        as_entries(
            not_returned, "l_orderkey", "l_partkey", "l_quantity", skip_nulls=True
        ),
    )


RETURNED_GOODS_PRODUCT_SQL = f"""
WITH returned (i, j, v) AS (
    SELECT l_suppkey, l_orderkey, l_quantity FROM lineitem WHERE l_returnflag = 'R'
), kept (i, j, v) AS (
    SELECT l_orderkey, l_partkey, l_quantity FROM lineitem WHERE l_returnflag <> 'R'
)
SELECT i, j, v FROM {product_sql(non_null_entries_sql("returned"), non_null_entries_sql("kept"))}
"""


def key_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the left entries by column index, the join key shared with the right operand."""
    return product.key_by_column(read_non_null_entries(spark, data_dir, "left_entries"))


KEY_BY_COLUMN_SQL = f"SELECT j AS k, i, v AS mv FROM {LEFT_ENTRIES_SQL}"


def key_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the right entries by row index, the join key shared with the left operand."""
    return product.key_by_row(read_non_null_entries(spark, data_dir, "right_entries"))


KEY_BY_ROW_SQL = f"SELECT i AS k, j, v AS nv FROM {RIGHT_ENTRIES_SQL}"


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both operands, keyed by the shared index and tagged by side."""
    return alignment.tag_operands(*read_operand_entries(spark, data_dir))


TAGGED_UNION_SQL = f"""
SELECT j AS k, 0 AS tag, i AS idx, v FROM {LEFT_ENTRIES_SQL}
UNION ALL SELECT i, 1, j, v FROM {RIGHT_ENTRIES_SQL}
"""


def operand_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup each left column with its matching right row, as sorted lists in chunks of 1,000."""
    return alignment.cogroup_operands(
        *read_operand_entries(spark, data_dir), piece_size=1000
    )


OPERAND_COGROUP_SQL = f"""
WITH placed AS (
    SELECT k, tag, struct_pack(idx, v) AS element,
        row_number() OVER (PARTITION BY k, tag ORDER BY idx, v) - 1 AS place
    FROM ({TAGGED_UNION_SQL})
)
SELECT k, CAST(place // 1000 AS INT) AS piece,
    coalesce(list(element ORDER BY place) FILTER (tag = 0), []) AS lhs,
    coalesce(list(element ORDER BY place) FILTER (tag = 1), []) AS rhs
FROM placed GROUP BY ALL
"""


def shared_index_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the operands on the shared index, returning every pair of entries in the product."""
    return product.join_entries(*read_operand_entries(spark, data_dir))


SHARED_INDEX_JOIN_SQL = f"""
SELECT m.j AS k, m.i, m.v AS mv, n.j, n.v AS nv
FROM {LEFT_ENTRIES_SQL} m JOIN {RIGHT_ENTRIES_SQL} n ON m.j = n.i
"""


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product term with its output coordinates, before aggregation."""
    return product.product_terms(*read_operand_entries(spark, data_dir))


PARTIAL_PRODUCTS_SQL = (
    f"SELECT i, j, v FROM {terms_sql(LEFT_ENTRIES_SQL, RIGHT_ENTRIES_SQL)}"
)


def cell_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count the left matrix's entries at each coordinate."""
    return sum_and_count_entries(read_non_null_entries(spark, data_dir, "left_entries"))


CELL_SUM_SQL = f"""
SELECT i, j, 0.0 + sum(v) AS v, count(*) AS n_entries FROM {LEFT_ENTRIES_SQL} GROUP BY i, j
"""


def row_major_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the left matrix in row-major order with global positions, and read it back."""
    sorted_df = alignment.sort_row_major(
        read_non_null_entries(spark, data_dir, "left_entries")
    )
    path = new_checkpoint_path(spark, "row-major")
    writer_with_success_marker(sorted_df).parquet(path)
    return spark.read.schema(sorted_df.schema).parquet(path)


ROW_MAJOR_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY i, j, v) AS pos, i, j, v, rank() OVER (ORDER BY i) AS row_start
FROM {LEFT_ENTRIES_SQL}
"""


def compact_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add contiguous, zero-based row and column indices to the left cells."""
    return alignment.with_compact_indices(
        materialize(read_cells(spark, data_dir, "left_entries"))
    )


COMPACT_INDICES_SQL = f"""
SELECT i, j, v,
    dense_rank() OVER (ORDER BY i) - 1 AS row_no, dense_rank() OVER (ORDER BY j) - 1 AS column_no
FROM {LEFT_CELLS_SQL}
"""


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left matrix by the sparse vector."""
    return dense.multiply_vector(
        read_non_null_entries(spark, data_dir, "left_entries"),
        read_non_null_entries(spark, data_dir, "vector_entries"),
    )


MATRIX_VECTOR_PRODUCT_SQL = f"""
SELECT m.i, sum(m.v * x.v) AS v
FROM {LEFT_ENTRIES_SQL} m JOIN vector_entries x ON m.j = x.i AND x.v IS NOT NULL GROUP BY m.i
"""


def sparse_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left matrix by the tall dense matrix to embed each sparse row."""
    entries = read_non_null_entries(spark, data_dir, "left_entries")
    embeddings = dense.times_block(
        entries, read_dense_block(spark, data_dir), DENSE_WIDTH
    )
    return dense.block_to_cells(embeddings)


SPARSE_DENSE_PRODUCT_SQL = (
    f"SELECT i, j, v FROM {product_sql(LEFT_ENTRIES_SQL, DENSE_CELLS_SQL)}"
)


def transposed_left_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transposed link matrix by the right operand."""
    return product.multiply(
        transpose(read_non_null_entries(spark, data_dir, "link_entries")),
        read_non_null_entries(spark, data_dir, "right_entries"),
    )


TRANSPOSED_LEFT_PRODUCT_SQL = f"""
SELECT a.j AS i, n.j, sum(a.v * n.v) AS v
FROM {non_null_entries_sql("link_entries")} a JOIN {RIGHT_ENTRIES_SQL} n ON a.i = n.i GROUP BY a.j, n.j
"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inner products between the left matrix's columns (upper triangle only)."""
    return gram.sparse_gram(materialize(read_cells(spark, data_dir, "left_entries")))


GRAM_MATRIX_SQL = f"""
WITH m AS {LEFT_CELLS_SQL}
SELECT a.j AS i, b.j, sum(a.v * b.v) AS v
FROM m a JOIN m b ON a.i = b.i AND a.j <= b.j GROUP BY a.j, b.j
"""


def dense_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of the embedding vectors."""
    return gram.dense_gram(read_table(spark, data_dir, "embeddings").toDF("i", "vec"))


DENSE_GRAM_MATRIX_SQL = """
WITH elements AS (
    SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INT) AS place,
        CAST(unnest(embedding) AS DOUBLE) AS x
    FROM embeddings
)
SELECT a.place AS i, b.place AS j, sum(a.x * b.x) AS v
FROM elements a JOIN elements b USING (vec_id)
WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL
"""


def reproducible_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of the dense rows, bitwise reproducible on any cluster."""
    return gram.exact_gram(read_dense_block(spark, data_dir), DENSE_WIDTH)


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left operand, the link matrix and the right operand."""
    table_names = ("left_entries", "link_entries", "right_entries")
    return algebra.multiply_chain(
        [read_cells(spark, data_dir, name) for name in table_names]
    )


MATRIX_CHAIN_PRODUCT_SQL = f"""
SELECT i, j, v FROM {product_sql(product_sql(LEFT_CELLS_SQL, LINK_CELLS_SQL), RIGHT_CELLS_SQL)}
"""


def matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the mesh matrix to the fourth power."""
    return algebra.power(read_cells(spark, data_dir, "mesh_entries"), 4)


MATRIX_POWER_SQL = f"""
WITH s AS {MESH_CELLS_SQL}
SELECT i, j, v FROM {product_sql(product_sql(product_sql("s", "s"), "s"), "s")}
"""


def scaled_product_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``2 * M @ A - 0.5 * M`` for the left operand M and the link matrix A."""
    left, links = read_operand_cells(spark, data_dir, right="link_entries")
    return algebra.multiply_add(2.0, left, links, -0.5, left)


SCALED_PRODUCT_SUM_SQL = f"""
SELECT i, j, 2 * coalesce(p.v, 0) - 0.5 * coalesce(m.v, 0) AS v
FROM {product_sql(LEFT_CELLS_SQL, LINK_CELLS_SQL)} p FULL JOIN {LEFT_CELLS_SQL} m USING (i, j)
"""


def masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the link matrix, masked by its own cells, to get each link's two-hop support."""
    cells = materialize(read_cells(spark, data_dir, "link_entries"))
    return masked.multiply_at(cells, cells, cells)


MASKED_PRODUCT_SQL = f"""
WITH cells AS {LINK_CELLS_SQL}
SELECT i, j, sum(t.v) AS v, count(t.v) AS n_terms
FROM cells LEFT JOIN {terms_sql("cells", "cells")} t USING (i, j) GROUP BY i, j
"""


def product_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diagonal of the squared link matrix: each index's reciprocal link weight."""
    entries = filter_finite_entries(read_table(spark, data_dir, "link_entries"))
    return masked.multiply_on_diagonal(entries, entries)


PRODUCT_DIAGONAL_SQL = f"""
WITH cells AS {LINK_CELLS_SQL}
SELECT i, sum(v) AS v, count(*) AS n_terms FROM {terms_sql("cells", "cells")} WHERE i = j GROUP BY i
"""


def masked_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each link matrix cell ``(i, j)`` by the inner product of dense rows ``i`` and ``j``."""
    cells = store_if_large(read_cells(spark, data_dir, "link_entries"))
    return masked.multiply_dense_masked(
        cells, read_dense_block(spark, data_dir), DENSE_WIDTH
    )


MASKED_DENSE_PRODUCT_SQL = f"""
WITH d AS {DENSE_CELLS_SQL}
SELECT a.i, a.j, sum(x.v * y.v) AS dot, a.v * sum(x.v * y.v) AS v
FROM {LINK_CELLS_SQL} a JOIN d x ON x.i = a.i JOIN d y ON y.i = a.j AND y.j = x.j
GROUP BY a.i, a.j, a.v
"""


def min_plus_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost two-hop path from each left row to each right column."""
    left, right = read_operand_entries(spark, data_dir)
    return algebra.min_plus(filter_finite_entries(left), filter_finite_entries(right))


MIN_PLUS_PRODUCT_SQL = f"""
SELECT m.i, n.j, m.v + n.v AS v, m.j AS via
FROM {finite_entries_sql("left_entries")} m JOIN {finite_entries_sql("right_entries")} n ON m.j = n.i
QUALIFY row_number() OVER (PARTITION BY m.i, n.j ORDER BY m.v + n.v, m.j) = 1
"""


def galerkin_coarse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarsen the mesh matrix using each index's block assignment."""
    assignments = read_table(spark, data_dir, "index_info").filter(
        "block_id IS NOT NULL"
    )
    blocks = assignments.select("i", col("block_id").alias("block"))
    coarse = algebra.coarsen(
        store_if_large(read_cells(spark, data_dir, "mesh_entries")), blocks
    )
    return coarse.withColumnsRenamed({"i": "block_i", "j": "block_j"})


GALERKIN_COARSE_MATRIX_SQL = f"""
SELECT p.block_id AS block_i, q.block_id AS block_j, sum(s.v) AS v, count(*) AS n_cells
FROM {MESH_CELLS_SQL} s JOIN index_info p ON p.i = s.i JOIN index_info q ON q.i = s.j
WHERE p.block_id IS NOT NULL AND q.block_id IS NOT NULL GROUP BY ALL
"""
