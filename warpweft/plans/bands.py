"""Grouped NumPy work on rows of numbers, which cross the shuffle as compressed columns.

Rows are dealt to *bands* of a task's worth each. Shuffled one by one, a term of a product takes
two to three times the bytes that it takes in a parcel with the others for its band. Nothing is
rounded: every value arrives bit for bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warpweft.functions.runs import Columns, Runs
from warpweft.plans.lineage import union_all

BAND = "_band"

_PACKED_CHUNK_SCHEMA = f"{BAND} int, side int, n_rows int, n_bytes int, data binary"
_NUMPY_TYPES = {"int": np.int64, "bigint": np.int64, "double": np.float64}

# The rows that a task gathers before it sends a parcel to each band.
_BYTES_PER_CHUNK = 32 * 2**20
_ROWS_PER_BATCH = 2**16


def assign_band(n_bands: int, *keys: Column | str) -> Column:
    """The column that sends rows with equal ``keys`` to the same band."""
    return pmod(xxhash64(*keys), lit(n_bands)).alias(BAND)


def apply_in_bands(
    kernel: Callable[..., Iterable[Columns]],
    schema: str,
    n_bands: int,
    *sides: DataFrame,
    combine: Callable[[Columns], Columns] | None = None,
) -> DataFrame:
    """Call ``kernel`` for each band that has rows, with the band's columns of every side.

    Sides hold integers and doubles without nulls, and a column from :func:`band_of`. A column of
    ``schema`` that the kernel leaves out is null. ``combine`` shrinks rows before the shuffle; a
    partial sum there keeps a hot key from filling its band.
    """
    layouts = [
        {n: _NUMPY_TYPES[kind] for n, kind in side.drop(BAND).dtypes} for side in sides
    ]
    struct = StructType.fromDDL(schema)
    result = to_arrow_schema(struct)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels = [parcel for batch in batches for parcel in batch.to_pylist()]
        if not parcels:
            return
        by_side = (
            [p for p in parcels if p["side"] == side] for side in range(len(layouts))
        )
        with np.errstate(over="ignore", invalid="ignore"):
            for rows in kernel(*map(_unpack, by_side, layouts)):
                absent = pa.nulls(len(next(iter(rows.values()))))
                table = pa.table(
                    {name: rows.get(name, absent) for name in result.names}
                )
                yield from table.cast(result).to_batches(_ROWS_PER_BATCH)

    packed = union_all(_pack(rows, side, combine) for side, rows in enumerate(sides))
    return packed.repartitionById(n_bands, BAND).mapInArrow(apply, struct)


def _pack(
    frame: DataFrame, side: int, combine: Callable[[Columns], Columns] | None
) -> DataFrame:
    types = {name: _NUMPY_TYPES[kind] for name, kind in frame.dtypes}
    struct = StructType.fromDDL(_PACKED_CHUNK_SCHEMA)
    schema = to_arrow_schema(struct)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            if any(column.null_count for column in chunk.columns):
                raise ValueError("a row that is dealt to a band has a null")
            rows = {name: np.asarray(chunk[name], kind) for name, kind in types.items()}
            rows = combine(rows) if combine else rows
            order = np.argsort(rows[BAND], kind="stable")
            bands = rows.pop(BAND)[order]
            words = np.stack(
                [column.view(np.uint64)[order] for column in rows.values()]
            )
            starts = Runs(bands).starts
            parcels = [
                (band, side, part.shape[1], *_compress(part.ravel()))
                for band, part in zip(
                    bands[starts].tolist(), np.split(words, starts[1:], axis=1)
                )
            ]
            yield pa.record_batch(list(zip(*parcels)), schema)

    return frame.mapInArrow(pack, struct)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A task's batches, gathered into tables that are worth a parcel to each band."""
    gathered, size = [], 0
    for batch in filter(len, batches):
        gathered.append(batch)
        size += batch.nbytes
        if size >= _BYTES_PER_CHUNK:
            yield pa.Table.from_batches(gathered)
            gathered, size = [], 0
    if gathered:
        yield pa.Table.from_batches(gathered)


def _compress(words: np.ndarray) -> tuple[int, bytes]:
    """Keep one word of each run, and put the bytes of equal significance side by side."""
    is_new = np.concatenate([[True], words[1:] != words[:-1]])
    raw = (
        np.packbits(is_new).tobytes()
        + words[is_new].view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(raw), pa.compress(raw, "zstd", asbytes=True)


def _unpack(parcels: list[dict], layout: dict[str, type]) -> Columns:
    words = np.empty((len(layout), sum(p["n_rows"] for p in parcels)), np.uint64)
    end = 0
    for parcel in parcels:
        start, end = end, end + parcel["n_rows"]
        n_words = len(layout) * parcel["n_rows"]
        raw = np.frombuffer(
            pa.decompress(parcel["data"], parcel["n_bytes"], "zstd"), np.uint8
        )
        marks, planes = np.split(raw, [-(-n_words // 8)])
        kept = planes.reshape(8, -1).T.copy().view(np.uint64).ravel()
        run = np.cumsum(np.unpackbits(marks, count=n_words), dtype=np.intp) - 1
        words[:, start:end] = kept[run].reshape(len(layout), -1)
    return {
        name: column.view(kind) for (name, kind), column in zip(layout.items(), words)
    }
