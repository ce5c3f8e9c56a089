"""Read and write matrices as delimited text, one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from warpweft.functions.lines import format_entry, is_well_formed, parse_lines
from warpweft.plans.lineage import materialize
from warpweft.sources.folders import Folder, writer_with_success_marker


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob as ``(file_path, line_text)``.

    Directories are read recursively. A byte-order mark at the start of a file identifies the
    encoding and is stripped; anywhere else it is treated as ordinary text.
    """
    return with_file_path(_read_text_files(spark, path))


def with_file_path(text_df: DataFrame) -> DataFrame:
    """Select ``(file_path, line_text)`` from a batch or streaming text source."""
    return text_df.select("_metadata.file_path", col("value").alias("line_text"))


def read_matrix(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read entries from a file, directory or glob. Reading a malformed line raises an error.

    Spark's CSV reader is unsuitable here: it skips empty lines, turns empty fields into nulls and
    rejects fields after the third.
    """
    return _parse_entries_strict(read_lines(spark, path), separator).select(
        "i", "j", "v"
    )


def write_matrix(entries: DataFrame, path: str, separator: str = "\t") -> None:
    """Write one line per entry, preserving row order. ``path`` must not already exist."""
    Folder(entries.sparkSession, path).require_absent()
    writer_with_success_marker(entries.select(format_entry(separator))).text(
        path, lineSep="\n"
    )


def read_in_file_order(
    spark: SparkSession, path: str, separator: str = "\t"
) -> DataFrame:
    """Read entries with ``pos``, their 1-based position across all files sorted by name.

    Tasks read each file split sequentially, so per-split row counts are enough to convert
    task-local row IDs into global positions without sorting the entries.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = _read_text_files(spark, path).select(
        *(f"_metadata.{name}" for name in split_keys),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    entries = materialize(
        _parse_entries_strict(lines, separator).drop("line_text", "reason")
    )
    split_stats = entries.groupBy(*split_keys).agg(
        F.max("serial").alias("last"), count("*").alias("size")
    )
    last_position = F.sum("size").over(Window.orderBy(*split_keys))
    offsets = split_stats.select(
        *split_keys, (last_position - col("last")).alias("shift")
    )
    position = col("serial") + col("shift")
    return entries.join(materialize(offsets), split_keys).select(
        position.alias("pos"), "i", "j", "v"
    )


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)


def _parse_entries_strict(lines: DataFrame, separator: str) -> DataFrame:
    """Parse lines into entries, raising an error on malformed input.

    Validation runs in a filter because a projection could be pruned or evaluated after a join.
    """
    error_message = format_string(
        "malformed line (%s) in %s: %s", "reason", "file_path", "line_text"
    )
    valid_or_raise = when(is_well_formed(), True).otherwise(raise_error(error_message))
    # Joins infer a not-null filter on their keys, which would drop bad lines before validation.
    non_null_cols = {name: coalesce(name, lit(0)) for name in ("i", "j", "v")}
    return (
        parse_lines(lines, separator).filter(valid_or_raise).withColumns(non_null_cols)
    )
