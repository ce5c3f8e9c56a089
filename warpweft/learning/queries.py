"""Queries that fit models to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpweft.inputs import DENSE_WIDTH, read_cells, read_dense_block, read_link_entries
from warpweft.learning import completion, decompositions, nonnegative
from warpweft.plans.lineage import materialize, new_checkpoint_path
from warpweft.sources.folders import writer_with_success_marker
from warpweft.sources.tables import read_table


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four singular values and right singular vectors of the left matrix."""
    return decompositions.singular_vectors(
        read_cells(spark, data_dir, "left_entries"), rank=4
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a three-component PCA model of the dense rows, then score every row."""
    block = read_dense_block(spark, data_dir)
    path = new_checkpoint_path(spark, "components")
    writer_with_success_marker(
        decompositions.fit_components(block, DENSE_WIDTH, count=3)
    ).parquet(path)
    components = spark.read.schema(decompositions.COMPONENT_SCHEMA).parquet(path)
    return decompositions.component_scores(block, components)


def nonnegative_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rank-4 non-negative factorization of the left matrix's positive cells."""
    return nonnegative.factorize(
        read_cells(spark, data_dir, "left_entries").filter("v > 0"), rank=4
    )


def matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save factors on 90% of the left matrix's cells, then predict the held-out 10%."""
    cells = materialize(read_cells(spark, data_dir, "left_entries"))
    path = new_checkpoint_path(spark, "factors")
    completion.fit_factors(cells.filter(~completion.is_held_out()), path)
    held_out = cells.filter(completion.is_held_out()).withColumnRenamed("v", "actual")
    return completion.predict(held_out, path)
