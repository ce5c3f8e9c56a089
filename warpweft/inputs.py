"""Read the tables in a data directory and prepare them as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.graphs.links import link_entries, weighted_links
from warpweft.operators.dense import filter_valid_rows
from warpweft.operators.entries import assemble, drop_null_entries
from warpweft.plans.lineage import store_if_large
from warpweft.sources.tables import read_table

DENSE_WIDTH = 8


def read_non_null_entries(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a matrix or vector table, dropping entries that contain nulls."""
    return drop_null_entries(read_table(spark, data_dir, table_name))


def read_cells(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a matrix table and assemble its entries into finite cells."""
    return assemble(read_table(spark, data_dir, table_name))


def read_operand_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the non-null entries of the left and right operands."""
    left, right = (
        read_non_null_entries(spark, data_dir, f"{side}_entries")
        for side in ("left", "right")
    )
    return left, right


def read_operand_cells(
    spark: SparkSession,
    data_dir: str,
    left: str = "left_entries",
    right: str = "right_entries",
) -> tuple[DataFrame, DataFrame]:
    """Read two matrix tables as finite cells for multiplication, materializing each if large."""
    left_cells, right_cells = (
        read_cells(spark, data_dir, table_name) for table_name in (left, right)
    )
    return store_if_large(left_cells), store_if_large(right_cells)


def read_dense_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the tall dense matrix."""
    return filter_valid_rows(read_table(spark, data_dir, "dense_rows"), DENSE_WIDTH)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link matrix as weighted links, materializing them for reuse if large."""
    return store_if_large(weighted_links(read_table(spark, data_dir, "link_entries")))


def read_link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid link entries without aggregating duplicates."""
    return link_entries(read_table(spark, data_dir, "link_entries"))


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source nodes for graph searches."""
    return read_table(spark, data_dir, "index_info").filter("is_source").select("i")
