"""Versioned Parquet tables built from immutable segments, so interrupted writes are safe.

Each write creates a segment directory ``<version>-changes-<id>``, which becomes visible only once
it is committed. Committed segments are never modified, and all earlier versions remain readable.
Each table supports a single writer at a time.

Files are sorted by key and use small pages, so Parquet's page index lets small lookups skip
unrelated rows. Change segments are compacted periodically to limit read amplification.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by
from pyspark.sql.types import StructType

from warpweft.plans.lineage import MaterializedFrame
from warpweft.plans.ordering import sort_for_write
from warpweft.plans.sizes import estimated_bytes, repartition_if_large, is_broadcastable
from warpweft.plans.skew import lookup
from warpweft.sources.folders import Folder, TemporaryFolder

# Segment kinds. A compacted segment's kind is suffixed with its first version, e.g. ``from9``.
_CHANGES = "changes"
_MERGED = "from"
_SNAPSHOT = "snapshot"

# Tiered compaction: this many segments of one tier are merged into one segment of the next.
_COMPACTION_THRESHOLD = 8

_PAGE_ROWS = 1000

# Push keys down to Parquet in IN lists of ten; for longer lists Spark pushes only a min/max range.
# Pushdown is only worthwhile for a limited number of keys and above a minimum table size.
_KEYS_PER_LIST = 10
_MOST_KEYS_NAMED = 200
_BYTES_WORTH_SKIPPING = 2**18


class _Segment(NamedTuple):
    version: int
    kind: str
    path: str

    @property
    def first_version(self) -> int:
        if self.kind.startswith(_MERGED):
            return int(self.kind.removeprefix(_MERGED))
        return self.version if self.kind == _CHANGES else 0


class ChangeLog:
    """An append-only table that stores each batch as a new version, starting at 1."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        """Files are sorted by ``keys``; the leading key is used for lookups."""
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(f"{schema}, _version int")
        self.columns = self._schema.names[:-1]
        self._known: dict[int, list[_Segment]] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first change."""
        return next(reversed(self._parts()), 0)

    def initialise(self, build_df: Callable[[], DataFrame]) -> None:
        """Write ``build_df()`` as version 0. No-op if the table already has a version."""
        if not self._parts():
            self._write_in_ranges(self._stamped(build_df(), 0), 0, _SNAPSHOT)

    def append(self, df: DataFrame, keep_empty: bool = False) -> None:
        """Append ``df`` as the next version. Empty batches are skipped unless ``keep_empty``."""
        version = self.version + 1
        sorted_df = self._stamped(df, version).sortWithinPartitions(*self.keys)
        if (
            self._write(sorted_df, version, _CHANGES, keep_empty)
            and not version % _COMPACTION_THRESHOLD
        ):
            self._compact(version)

    def changes(
        self, start_version: int = 1, end_version: int | None = None
    ) -> DataFrame:
        """Return the rows added from ``start_version`` to ``end_version``, inclusive."""
        return self._read(self._cover(start_version, end_version)).drop("_version")

    def history(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return rows up to ``version``. Rows with a leading key not in ``near`` may be pruned."""
        return self._read(self._cover(0, version), near).drop("_version")

    def _compact(self, version: int) -> None:
        """Compact the last 8 versions (64 at every 64th, etc.) to limit write amplification."""
        span = _COMPACTION_THRESHOLD
        while not version % (span * _COMPACTION_THRESHOLD):
            span *= _COMPACTION_THRESHOLD
        segments = [
            seg for seg in self._cover(0, version) if seg.first_version > version - span
        ]
        self._write_in_ranges(
            self._read(segments), version, f"{_MERGED}{segments[0].first_version}"
        )

    def _parts(self) -> dict[int, list[_Segment]]:
        """Return committed segments by ascending version, listing only uncached versions."""
        while True:
            pattern = f"{next(reversed(self._known)) + 1:08d}-*" if self._known else "*"
            names = Folder(self.spark, self.path).finished_children(pattern)
            if not names:
                return self._known
            self._note(names)

    def _note(self, names: Sequence[str]) -> None:
        segments_by_version: dict[int, list[_Segment]] = {}
        for name in names:
            version, kind, _ = name.split("-")
            segments = segments_by_version.setdefault(int(version), [])
            if any(seg.kind == kind for seg in segments):
                raise RuntimeError(
                    f"two writers have changed {self.path} at the same time"
                )
            segments.append(_Segment(int(version), kind, f"{self.path}/{name}"))
        self._known |= segments_by_version

    def _cover(self, start_version: int, end_version: int | None) -> list[_Segment]:
        """Return the fewest segments that cover the inclusive version range, oldest first."""
        latest, segments = self.version, []
        version = latest if end_version is None else min(end_version, latest)
        while version >= start_version and version in self._known:
            candidates = (
                seg
                for seg in self._known[version]
                if seg.first_version >= start_version
            )
            segments.append(min(candidates, key=lambda seg: seg.first_version))
            version = segments[-1].first_version - 1
        return segments[::-1]

    def _read(
        self, segments: list[_Segment], near: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self._schema).parquet(
            *(seg.path for seg in segments)
        )
        if not segments:
            return df.limit(0)
        if near is None or estimated_bytes(df) < _BYTES_WORTH_SKIPPING:
            return df
        leading_key = col(self.keys[0])
        values = [
            key
            for (key,) in near.select(leading_key).distinct().take(_MOST_KEYS_NAMED + 1)
        ]
        if len(values) > _MOST_KEYS_NAMED:
            return df
        chunks = (
            values[i : i + _KEYS_PER_LIST]
            for i in range(0, len(values), _KEYS_PER_LIST)
        )
        return df.filter(
            reduce(or_, map(leading_key.isin, chunks), leading_key.isNull())
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        """Add ``_version`` and conform to the table schema, filling missing columns with null."""
        return df.withColumn("_version", lit(version)).to(self._schema)

    def _write_in_ranges(self, df: DataFrame, version: int, kind: str) -> None:
        """Write files range-partitioned by key. Materialize ``df`` first, as the sort samples it."""
        with MaterializedFrame(df, n=count("*")) as materialized:
            self._write(
                sort_for_write(materialized.frame, self.keys, materialized["n"]),
                version,
                kind,
            )

    def _write(
        self, df: DataFrame, version: int, kind: str, keep_empty: bool = True
    ) -> bool:
        """Write a segment and return whether it was committed."""
        folder = TemporaryFolder(self.spark, self.path, f"{version:08d}-{kind}")
        observation = Observation()
        (
            df.observe(observation, count("*").alias("rows"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .option("parquet.page.row.count.limit", _PAGE_ROWS)
            .parquet(folder.path)
        )
        if not (keep_empty or observation.get["rows"]):
            folder.remove()
            return False
        folder.mark_finished()
        self._note(Folder(self.spark, self.path).finished_children(f"{version:08d}-*"))
        return True


class KeyedTable(ChangeLog):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, which readers merge with the latest snapshot. A new
    snapshot is written once the changes exceed its size, keeping the rewrite cost proportional
    to the volume of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        deleted_if: str = "false",
    ) -> None:
        """``deleted_if`` is a SQL predicate that marks a changed row as a tombstone for its key."""
        super().__init__(spark, path, schema, keys)
        self._deleted_if = deleted_if

    def upsert(self, df: DataFrame, keep_empty: bool = False) -> None:
        """Insert, update or delete rows by key. Keys in ``df`` must be unique."""
        self.append(df, keep_empty)

    def unseen_versions(self, source: ChangeLog) -> range:
        """Return the versions of ``source`` that have not been applied yet.

        This table must commit one version per source version. Its version number then tracks
        progress, so each source version is applied exactly once across restarts and retries.
        """
        return range(self.version + 1, source.version + 1)

    def read(
        self, version: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        ``within`` filters by key and must hold distinct values of the leading key or the full key.
        If it is small, only matching pages are read and only matching rows are shuffled.
        """
        snapshot, changes = self._current_parts(version)
        if within is not None:
            df = self._read(snapshot + changes, near=within)
            if set(within.columns) == set(self.keys):
                df = (
                    df
                    if is_broadcastable(within)
                    else repartition_if_large(df, self.keys)
                )
                df = df.join(within, self.keys, "left_semi")
            else:
                df = lookup(df, within, within.columns, "left_semi")
            return self._latest(df) if changes else df.select(*self.columns)
        changed = self._read(changes)
        unchanged = self._read(snapshot).join(changed, self.keys, "left_anti")
        return unchanged.select(*self.columns).unionByName(self._latest(changed))

    @contextmanager
    def beside(self, df: DataFrame, *exprs: str) -> Iterator[DataFrame]:
        """Yield ``df`` left-joined with ``exprs`` evaluated on each key's current row.

        ``df`` must have unique keys and is materialized for the duration of the ``with`` block.
        Files outside its leading key range are skipped.
        """
        leading_key = col(self.keys[0])
        with MaterializedFrame(
            df, low=F.min(leading_key), high=F.max(leading_key)
        ) as batch:
            matched = self.read(within=batch.frame.select(*self.keys))
            current = matched.filter(leading_key.between(batch["low"], batch["high"]))
            yield batch.frame.join(
                current.selectExpr(*self.keys, *exprs), self.keys, "left"
            )

    def _compact(self, version: int) -> None:
        snapshot, changes = self._current_parts(version)
        if estimated_bytes(self._read(changes)) > estimated_bytes(self._read(snapshot)):
            self._write_in_ranges(
                self._stamped(self.read(), version), version, _SNAPSHOT
            )
        else:
            super()._compact(version)

    def _current_parts(
        self, version: int | None
    ) -> tuple[list[_Segment], list[_Segment]]:
        segments = self._cover(0, version)
        snapshot = [seg for seg in segments if seg.kind == _SNAPSHOT]
        return snapshot, segments[len(snapshot) :]

    def _latest(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            max_by(c, "_version").alias(c) for c in self.columns if c not in self.keys
        ]
        latest = df.groupBy(*self.keys).agg(*agg_exprs)
        return latest.filter(f"NOT ({self._deleted_if})").select(*self.columns)


class RunningSumTable(KeyedTable):
    """Per-key running sum ``v`` and count ``n_terms``, with the previous sum in ``old_v``."""

    def __init__(self, spark: SparkSession, path: str, key_schema: str) -> None:
        schema = f"{key_schema}, v double, n_terms long, old_v double"
        super().__init__(spark, path, schema, StructType.fromDDL(key_schema).names)

    def add(self, increments: DataFrame) -> None:
        """Increment ``v`` and ``n_terms`` in a new version. Input keys must be unique."""
        with self.beside(increments, "v AS old_v", "n_terms AS old_terms") as joined:
            updated = joined.selectExpr(
                *self.keys,
                "coalesce(old_v, 0) + v AS v",
                "coalesce(old_terms, 0) + n_terms AS n_terms",
                "old_v",
            )
            self.upsert(updated, keep_empty=True)
