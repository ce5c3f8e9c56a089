"""Intermediate storage for partial products between the two stages of a file job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.sources.folders import Folder, writer_with_success_marker
from warpweft.sources.tables import read_entries


class IncompleteStoreError(RuntimeError):
    """Raised when partial products are missing or incomplete, so their sums would be wrong."""


def write_terms(terms: DataFrame, path: str) -> None:
    """Write partial products ``(i, j, v)`` as Parquet. ``path`` must not already exist."""
    Folder(terms.sparkSession, path).require_absent()
    writer_with_success_marker(terms.select("i", "j", "v")).parquet(path)


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read partial products from ``path``, which must have a ``_SUCCESS`` marker."""
    if not Folder(spark, path).is_finished():
        raise IncompleteStoreError(f"{path} does not hold completely stored terms")
    return read_entries(spark, path)
