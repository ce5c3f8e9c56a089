"""Compact encodings for shuffling texts, n-grams and n-gram counts.

A corpus has more distinct n-grams than words. One row per n-gram would shuffle several times the
size of the text, so n-grams are encoded as sorted runs, at about six bytes each, and exploded into
rows after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode

from warpweft.llm.batches import apply_kernel, lists_from_offsets
from warpweft.llm.words import Words

# Each hash is split into three fields. The high bits repeat within a sorted run, so they compress
# well in the shuffle.
RUN_FIELDS = "high array<short>, middle array<short>, low array<int>, count array<int>"


def encode_runs(
    hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode sorted hashes and counts as :data:`RUN_FIELDS`, split into runs at ``offsets``."""
    fields = {
        "high": (hashes >> 48).astype(np.int16),
        "middle": (hashes >> 32).astype(np.int16),
        "low": hashes.astype(np.int32),
        "count": counts.astype(np.int32),
    }
    return {
        name: lists_from_offsets(values, offsets) for name, values in fields.items()
    }


def explode_runs(runs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode runs into one row per ``gram``, with its ``count`` and its ``slot`` in the run."""
    gram_expr = "shiftleft(bigint(high[slot]), 48) ^ shiftleft(bigint(middle[slot]), 32) ^ last AS gram"
    exploded = runs.select("*", posexplode("low").alias("slot", "last"))
    return exploded.selectExpr(*keep_cols, "slot", gram_expr, "count[slot] AS count")


def pack_lookup_results(matches: DataFrame) -> DataFrame:
    """Pack the consecutive ``(part, batch, slot, count)`` rows of a run into one ``answer``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids, batch_ids, slots, counts = (
                column.to_numpy() for column in batch.columns
            )
            splits = np.flatnonzero(np.diff(partition_ids) | np.diff(batch_ids)) + 1
            payloads = pa.array(
                map(pack_answer, np.split(slots, splits), np.split(counts, splits))
            )
            yield batch.select(["part", "batch"]).take([0, *splits]).append_column(
                "answer", payloads
            )

    return matches.mapInArrow(pack_batches, "part int, batch int, answer binary")


def pack_answer(slots: np.ndarray, counts: np.ndarray) -> bytes:
    """Pack slots and their positive counts, preserving order. Ascending slots compress best."""
    values = np.array([np.diff(slots.astype(np.int64), prepend=0), counts], "<i8")
    # Bytes at the same position are similar across values, so compress each byte plane separately.
    planes = values.view(np.uint8).reshape(2, -1, 8).swapaxes(1, 2).reshape(16, -1)
    is_stored = planes.any(axis=1)
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes[is_stored])
    return b"".join([len(slots).to_bytes(4, "little"), np.packbits(is_stored), *frames])


def unpack_lookup_result(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed lookup result into its slots and counts."""
    n_slots = int.from_bytes(payload[:4], "little")
    plane_ids = np.flatnonzero(np.unpackbits(np.frombuffer(payload, np.uint8, 2, 4)))
    planes = np.zeros((16, n_slots), np.uint8)
    decompressed = pa.decompress(payload[6:], len(plane_ids) * n_slots, "zstd")
    planes[plane_ids] = np.frombuffer(decompressed, np.uint8).reshape(
        len(plane_ids), n_slots
    )
    deltas, counts = (
        planes.reshape(2, 8, -1).swapaxes(1, 2).copy().view("<i8").reshape(2, -1)
    )
    return deltas.cumsum(), counts


def pack_words(text: Column, separators: bytes) -> Column:
    """Compress a text's words with zstd, a third smaller than with the default shuffle codec."""

    def compress_texts(texts: pa.Array) -> pa.Array:
        normalised = Words.of(texts, separators).spaced_texts()
        frames = (pa.compress(text, "zstd", asbytes=True) for text in normalised)
        return pa.array(
            [
                len(text).to_bytes(4, "little") + frame
                for text, frame in zip(normalised, frames)
            ]
        )

    return apply_kernel(compress_texts, "binary", text)


def unpack_words(packed: pa.Array) -> Words:
    sized_frames = (
        (payload[4:], int.from_bytes(payload[:4], "little"))
        for payload in packed.to_pylist()
    )
    return Words.of_spaced(
        [
            pa.decompress(frame, size, "zstd", asbytes=True)
            for frame, size in sized_frames
        ]
    )
