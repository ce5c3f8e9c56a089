"""Compute many independent matrix products in one job. Bad input fails only its own run.

The input has one row per file: ``run_id``, ``operand`` and the full ``file_text``. ``run_id`` is an
extra join and grouping key, so every run is distributed across the cluster regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    when,
)

from warpweft.functions.lines import parse_lines, split_lines
from warpweft.operators.entries import drop_null_entries
from warpweft.operators.product import multiply
from warpweft.plans.lineage import MaterializedFrame
from warpweft.plans.sizes import repartition_across_cores
from warpweft.plans.skew import lookup
from warpweft.sources.folders import Folder, writer_with_success_marker
from warpweft.sources.tables import LEFT, OPERANDS


def run_status(files: DataFrame) -> DataFrame:
    """Return each run's ``status`` and ``exit_code``, plus entry and term counts for valid runs.

    The status is ``missing_input`` if an operand has no file or a file's text is null, otherwise
    ``malformed`` if any line fails to parse, otherwise ``ok``. Terms are counted, not computed.
    """
    return _aggregate_run_status(_parse_files(files))


def multiply_runs(files: DataFrame, cells_path: str, failures_path: str) -> None:
    """Write the product cells of every valid run and a table of the failed runs."""
    spark = files.sparkSession
    for path in (cells_path, failures_path):
        Folder(spark, path).require_absent()
    with MaterializedFrame(_parse_files(files)) as lines:
        failures = (
            _aggregate_run_status(lines.frame)
            .filter("exit_code <> 0")
            .select("run_id", "status")
        )
        writer_with_success_marker(failures).parquet(failures_path)
        failed_runs = spark.read.schema("run_id long").parquet(failures_path)
        entries = lookup(
            drop_null_entries(lines.frame), failed_runs, ["run_id"], "left_anti"
        )
        cells = multiply(
            entries.filter("is_left"), entries.filter("NOT is_left"), by=["run_id"]
        )
        writer_with_success_marker(cells).parquet(cells_path)


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per line. An empty file or unknown operand yields one null entry."""
    is_operand = col("operand").isin(*OPERANDS)
    split_files = repartition_across_cores(files).select(
        "run_id",
        when(is_operand, col("operand") == LEFT).alias("is_left"),
        (is_operand & isnull("file_text")).alias("unreadable"),
        when(is_operand, split_lines(col("file_text"))).alias("line_text"),
    )
    lines = split_files.withColumn("line_text", explode_outer("line_text"))
    is_malformed = isnotnull("line_text") & isnotnull("reason")
    return (
        parse_lines(lines)
        .withColumn("malformed", is_malformed)
        .drop("line_text", "reason")
    )


def _aggregate_run_status(lines: DataFrame) -> DataFrame:
    join_key_stats = lines.groupBy("run_id", expr("if(is_left, j, i)")).agg(
        expr("count(v) FILTER (WHERE is_left)").alias("n_left"),
        expr("count(v) FILTER (WHERE NOT is_left)").alias("n_right"),
        expr("bool_or(is_left)").alias("has_left"),
        expr("bool_or(NOT is_left)").alias("has_right"),
        bool_or("unreadable").alias("unreadable"),
        bool_or("malformed").alias("malformed"),
    )
    has_input = bool_or("has_left") & bool_or("has_right") & ~bool_or("unreadable")
    is_ok = has_input & ~bool_or("malformed")
    return join_key_stats.groupBy("run_id").agg(
        when(is_ok, "ok")
        .when(has_input, "malformed")
        .otherwise("missing_input")
        .alias("status"),
        when(is_ok, 0).otherwise(1).alias("exit_code"),
        when(is_ok, F.sum("n_left")).alias("m_entries"),
        when(is_ok, F.sum("n_right")).alias("n_entries"),
        when(is_ok, expr("sum(n_left * n_right)")).alias("n_terms"),
    )
