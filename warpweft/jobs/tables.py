"""Multiply matrices stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from warpweft.operators.entries import drop_null_entries, is_complete
from warpweft.operators.product import multiply
from warpweft.plans.lineage import union_all
from warpweft.sources.folders import Folder, writer_with_success_marker
from warpweft.sources.tables import OPERANDS, read_entries


def multiply_tables(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    product_path: str,
    quarantine_path: str,
) -> None:
    """Multiply two Parquet tables of entries and write the product as Parquet.

    Entries that contain a null are excluded and quarantined with their operand name.
    The output paths must not already exist.
    """
    for path in (product_path, quarantine_path):
        Folder(spark, path).require_absent()
    left = read_entries(spark, left_path)
    right = read_entries(spark, right_path)
    invalid_entries = union_all(
        entries.filter(~is_complete(entries)).select(lit(operand).alias("operand"), "*")
        for operand, entries in zip(OPERANDS, (left, right))
    )
    writer_with_success_marker(invalid_entries).parquet(quarantine_path)
    writer_with_success_marker(
        multiply(drop_null_entries(left), drop_null_entries(right))
    ).parquet(product_path)
