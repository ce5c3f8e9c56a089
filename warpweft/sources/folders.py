"""Directory utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the path exists and writes a ``_SUCCESS`` marker on commit."""
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("errorifexists").option(marker_option, "true")


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for a single directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use by non-Spark readers."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_finished(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker."""
        return self._files.exists(self._make_path(self._path, _SUCCESS_MARKER))

    def mark_finished(self) -> None:
        self._files.create(self._make_path(self._path, _SUCCESS_MARKER)).close()

    def finished_children(self, glob: str = "*") -> list[str]:
        """Return the sorted names of immediate subdirectories that have a ``_SUCCESS`` marker."""
        markers = self._files.globStatus(
            self._make_path(self._path, f"{glob}/{_SUCCESS_MARKER}")
        )
        return sorted(
            marker.getPath().getParent().getName() for marker in markers or []
        )

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other._full_name()}/".startswith(f"{self._full_name()}/")

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def require_resumable(self) -> None:
        """Raise if the path exists and is not a directory containing only Spark output files."""
        if not self.exists():
            return
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        is_directory = self._files.getFileStatus(self._path).isDirectory()
        if not is_directory or not all(
            name.startswith(("part-", "_", ".")) for name in names
        ):
            raise FileExistsError(
                f"{self.path} exists and is not the output of a stopped run"
            )

    def set_aside(self) -> None:
        """Move incomplete output to ``<path>.unfinished-<id>`` so the path can be reused."""
        self.require_resumable()
        backup_path = self._path.suffix(f".unfinished-{uuid.uuid4().hex[:8]}")
        if self.exists() and not self._files.rename(self._path, backup_path):
            raise OSError(f"could not set the unfinished {self.path} aside")

    def _full_name(self) -> str:
        return self._files.makeQualified(self._path).toString()


class TemporaryFolder(Folder):
    """A temporary directory. Its unique name means it is not shared, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
