"""Utilities for running NumPy kernels over text in Arrow batches sized by byte count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A kernel's working arrays are tens of times its input size; this keeps them roughly cache-sized.
KERNEL_BATCH_BYTES = 2**18


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into similarly sized slices. A slice may exceed ``limit`` by under one item."""
    if not len(sizes):
        return []
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    n_slices = max(1, -(-int(end_offsets[-1]) // limit))
    split_points = (
        np.searchsorted(
            end_offsets, np.arange(1, n_slices) * (end_offsets[-1] / n_slices)
        )
        + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise(np.unique([0, *split_points, len(sizes)]).tolist())
    ]


def iter_byte_batches(
    texts: pa.Array, limit: int = KERNEL_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``limit`` bytes each."""
    for batch_slice in balanced_slices(pc.binary_length(texts).to_numpy(), limit):
        yield texts[batch_slice]


def apply_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``kernel`` in small batches as a scalar Arrow UDF. The first column holds the text."""

    def apply(*arrays: pa.Array) -> pa.Array:
        slices = balanced_slices(
            pc.binary_length(arrays[0]).to_numpy(), KERNEL_BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                kernel(*(array[batch_slice] for array in arrays))
                for batch_slice in slices
            ]
        )

    return arrow_udf(apply, result_type)(*columns)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying the bytes. Inverse of :func:`flatten_strings`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def sliding_uint64_view(text: bytes) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=1)


def lists_from_offsets(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
