"""File sources, sinks and trigger configuration for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from warpweft.sources.tables import EDIT_SCHEMA, UPDATE_SCHEMA
from warpweft.sources.text import with_file_path


def read_update_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream appended entries from a directory of Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(UPDATE_SCHEMA)
        .parquet(path)
    )


def read_edit_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cell edits from a directory of Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(EDIT_SCHEMA).parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines with their ``file_path`` from a directory of text files."""
    return with_file_path(_create_stream_reader(spark, files_per_batch).text(path))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes all available input and terminates. On restart, it resumes from the checkpoint.
    """

    checkpoint_path: str
    interval: str | None = None

    def each_batch(
        self, name: str, stream: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``process_batch``, which must be idempotent."""
        writer = stream.writeStream.outputMode("update")
        return self._start(
            name, writer.foreachBatch(lambda batch, _: process_batch(batch))
        )

    def to_files(self, name: str, stream: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet directory with exactly-once semantics."""
        return self._start(
            name, stream.writeStream.format("parquet").option("path", path)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.checkpoint_path}/{name}"
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
