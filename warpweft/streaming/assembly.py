"""Streaming matrix assembly from incoming text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from warpweft.functions.lines import is_well_formed, parse_lines
from warpweft.jobs.ingest import find_malformed_lines
from warpweft.operators.entries import sum_and_count_entries
from warpweft.plans.lineage import union_all
from warpweft.sources.tables import ENTRY_SCHEMA
from warpweft.sources.versioned import KeyedTable
from warpweft.streaming.running import StreamConfig


class TextCellAggregator:
    """Aggregate text entries into per-operand cell sums, stored under ``path``.

    Running sums are kept in Spark's state store. Each micro-batch upserts only the changed cells
    and never reads the table, so its cost does not grow with matrix size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"operand string, {ENTRY_SCHEMA}, n_entries long"
        self._cells = KeyedTable(spark, f"{path}/cells", schema, ["operand", "i", "j"])
        self.quarantine_path = f"{path}/quarantine"

    def start(
        self, operands: Mapping[str, DataFrame], config: StreamConfig
    ) -> list[StreamingQuery]:
        """Start queries that aggregate each operand's lines and quarantine malformed ones."""
        lines = union_all(
            stream.withColumn("operand", lit(name)) for name, stream in operands.items()
        )
        sums = sum_and_count_entries(
            parse_lines(lines).filter(is_well_formed()), by=["operand"]
        )
        return [
            config.each_batch("cells", sums, self._cells.upsert),
            config.to_files(
                "quarantine", find_malformed_lines(lines), self.quarantine_path
            ),
        ]

    def read(self) -> DataFrame:
        """Return the current cells as ``(operand, i, j, v, n_entries)``."""
        return self._cells.read()
