"""Lineage truncation using tables written to the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning and gives Spark accurate size
statistics, so the next iteration is planned from actual sizes instead of compounded estimates.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from warpweft.plans.sizes import is_broadcastable
from warpweft.sources.folders import TemporaryFolder

# Iterations that run as one query between checkpoints. A longer interval saves writes but
# increases both planning time and the recomputation needed after an executor is lost.
CHECKPOINT_INTERVAL = 5

_materialized: WeakSet[DataFrame] = WeakSet()
_scratch: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


class NotConvergedError(RuntimeError):
    """Raised when an algorithm hits its iteration limit before reaching the requested tolerance."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="warpweft-")).as_uri()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return _new_checkpoint_folder(spark, label).path


def _new_checkpoint_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_dir(spark), f"warpweft-{label}")


class MaterializedFrame:
    """A DataFrame written to its own directory, with aggregate metrics observed during the write.

    ``materialized.frame`` reads the table and ``materialized[name]`` returns a metric. Metrics are
    collected in the write stage, where Spark counts each partition once regardless of retries.
    The directory is deleted by :meth:`replace`, on exit from a ``with`` block, or otherwise when
    the application ends.
    """

    _compression: str | None = None

    def __init__(self, frame: DataFrame | None = None, **metrics: Column) -> None:
        """Write ``frame`` if given. Omit it when a loop's first iteration produces the data."""
        self._folder: TemporaryFolder | None = None
        if frame is not None:
            self.replace(frame, **metrics)

    def replace(self, frame: DataFrame, **metrics: Column) -> None:
        """Write ``frame``, which may read from the previous table, then delete that table."""
        spark = frame.sparkSession
        folder = _new_checkpoint_folder(spark, "stage")
        observation = Observation()
        if metrics:
            frame = frame.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        frame.write.parquet(folder.path, compression=self._compression)
        folder.remove_at_exit()
        self._discard()
        self._folder = folder
        self._measures = observation.get if metrics else {}
        self.frame = spark.read.schema(frame.schema).parquet(folder.path)

    def append(self, frame: DataFrame) -> None:
        """Append rows without rewriting existing data. Metrics are not updated."""
        schema = self.frame.schema
        writer = frame.select(*schema.names).write
        writer.parquet(self._folder.path, mode="append", compression=self._compression)
        self.frame = frame.sparkSession.read.schema(schema).parquet(self._folder.path)

    def __getitem__(self, metric_name: str) -> Any:
        return self._measures[metric_name]

    def __enter__(self) -> MaterializedFrame:
        return self

    def __exit__(self, *_: object) -> None:
        self._discard()

    def _discard(self) -> None:
        if self._folder is not None:
            self._folder.remove()


class CompressedMaterializedFrame(MaterializedFrame):
    """A :class:`MaterializedFrame` that uses zstd, for tables much larger than the input."""

    _compression = "zstd"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back. Calling this again on the result is a no-op.

    The table is deleted when the enclosing :func:`scratch_tables` block exits, or otherwise when
    the application ends.
    """
    if frame not in _materialized:
        materialized = MaterializedFrame(frame)
        if (cleanup_stack := _scratch.get()) is not None:
            cleanup_stack.enter_context(materialized)
        frame = materialized.frame
        _materialized.add(frame)
    return frame


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block.

    A :class:`MaterializedFrame` that is created directly is not deleted.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch.reset, _scratch.set(cleanup_stack))
        yield


def store_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is too large to broadcast, since a join will read it twice."""
    return frame if is_broadcastable(frame) else materialize(frame)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def split_steps_by_checkpoint(
    steps: int, size: int = CHECKPOINT_INTERVAL
) -> list[range]:
    """Split the step numbers 1 to ``steps`` into the batches that run between checkpoints."""
    return [
        range(start, min(start + size, steps + 1))
        for start in range(1, steps + 1, size)
    ]
