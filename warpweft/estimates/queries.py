"""Estimation and search queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.estimates import dense_neighbours, magnitudes, sketches, sparse_neighbours
from warpweft.inputs import (
    DENSE_WIDTH,
    read_operand_cells,
    read_operand_entries,
    read_cells,
    read_dense_block,
)
from warpweft.operators.entries import filter_finite_entries
from warpweft.operators.product import multiply_cells
from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import read_table


def product_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cell count of each product row, to size a job before running it."""
    return sketches.estimate_row_sizes(*read_operand_entries(spark, data_dir))


def product_norm_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Frobenius norm of ``left @ links @ right``."""
    tables = ("left_entries", "link_entries", "right_entries")
    norm = sketches.estimate_frobenius(
        [filter_finite_entries(read_table(spark, data_dir, t)) for t in tables]
    )
    return literal_frame(spark, [(norm,)], "frobenius double")


def row_random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each left row to 64 dimensions, approximately preserving norms and distances."""
    return sketches.project_rows(
        filter_finite_entries(read_table(spark, data_dir, "left_entries")), width=64
    )


def approximate_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse approximation of the product with at most 20% relative Frobenius error."""
    return magnitudes.sparse_product(
        *read_operand_cells(spark, data_dir), relative_error=0.2
    )


def product_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 cells of the product by magnitude."""
    return magnitudes.top_k_cells_by_magnitude(
        *read_operand_cells(spark, data_dir), count=1000
    )


def product_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of the product's cell magnitudes, for choosing a pruning threshold."""
    product = multiply_cells(*read_operand_cells(spark, data_dir))
    return magnitudes.magnitude_quantiles(product, [10, 25, 50, 75, 90, 99])


def approximate_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top five neighbours of each dense row by inner product."""
    return dense_neighbours.top_inner_products(
        read_dense_block(spark, data_dir), DENSE_WIDTH, 5
    )


def approximate_row_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top five neighbours of each left row by cosine similarity."""
    return sparse_neighbours.find_similar_rows(
        read_cells(spark, data_dir, "left_entries"), count=5
    )
