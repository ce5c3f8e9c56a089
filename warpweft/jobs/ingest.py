"""Ingest raw matrix text into a table, quarantining malformed lines instead of failing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from warpweft.functions.lines import is_well_formed, parse_lines
from warpweft.plans.lineage import MaterializedFrame, union_all
from warpweft.sources.folders import Folder, writer_with_success_marker
from warpweft.sources.tables import ENTRY_SCHEMA
from warpweft.sources.text import read_lines


def find_malformed_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Return the rows whose ``line_text`` fails to parse, with the failure ``reason``."""
    return (
        parse_lines(lines, separator)
        .filter(~is_well_formed())
        .select(*lines.columns, "reason")
    )


def ingest_operands(
    spark: SparkSession,
    operand_paths: Mapping[str, str],
    table_path: str,
    quarantine_path: str,
) -> None:
    """Load the text of each named operand into one typed table, partitioned by operand.

    Malformed lines are quarantined unchanged, with their operand, file and reason. Every line
    is written to exactly one of the two output paths, which must not already exist.
    """
    for path in (table_path, quarantine_path):
        Folder(spark, path).require_absent()
    lines = union_all(
        read_lines(spark, path).withColumn("operand", lit(operand))
        for operand, path in operand_paths.items()
    )
    text_if_malformed = when(~is_well_formed(), col("line_text"))
    with MaterializedFrame(
        parse_lines(lines).withColumn("line_text", text_if_malformed)
    ) as parsed:
        malformed_lines = parsed.frame.filter(~is_well_formed()).drop("i", "j", "v")
        writer_with_success_marker(malformed_lines).parquet(quarantine_path)
        entries = parsed.frame.filter(is_well_formed()).select("operand", "i", "j", "v")
        writer_with_success_marker(entries).partitionBy("operand").parquet(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`ingest_operands`. ``operand`` filters prune partitions."""
    table = spark.read.schema(f"{ENTRY_SCHEMA}, operand string").parquet(table_path)
    return table.select("operand", "i", "j", "v")
