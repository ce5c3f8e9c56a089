"""Simple-8b integer compression: bit-pack values into 64-bit words (Anh and Moffat, 2010).

The top four bits of a word are a selector that defines the layout of its 60-bit payload. An
all-ones word is an escape marker for a value too large for the payload, which is stored in a
separate array. Words never cross block boundaries, so any range of blocks can be decoded
independently in one vectorised pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from warpweft.llm.batches import sizes_to_offsets

# Values per word and bits per value for selectors 0 to 15.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

PAYLOAD_BITS = 60
ESCAPE = np.uint64(2**PAYLOAD_BITS - 1)
BLOCK_SIZE = 1024


class PackedIntegers(NamedTuple):
    """Encoded integers. ``offsets`` holds each block's first value, word and escape index."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def pack(values: np.ndarray, block_size: int = BLOCK_SIZE) -> PackedIntegers:
    """Pack unsigned integers of up to 64 bits, greedily choosing the densest selector."""
    values = np.asarray(values, np.uint64)
    fields = np.minimum(values, ESCAPE)
    escaped = np.flatnonzero(fields == ESCAPE)
    blocks = np.arange(0, len(values), block_size)

    best_selectors = _choose_selectors(fields, block_size)
    starts = _word_starts(best_selectors, blocks)
    selectors = best_selectors[starts]
    payloads = np.bitwise_or.reduceat(fields << _field_shifts(selectors), starts)
    words = selectors.astype(np.uint64) << PAYLOAD_BITS | payloads
    offsets = [
        blocks,
        np.searchsorted(starts, blocks),
        np.searchsorted(escaped, blocks),
    ]
    return PackedIntegers(words, values[escaped], np.column_stack(offsets))


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode a range of complete blocks. ``escapes`` must cover exactly those blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.intp)
    counts = COUNTS[selectors]
    masks = (np.uint64(1) << WIDTHS) - np.uint64(1)
    values = np.repeat(words, counts) >> _field_shifts(selectors)
    values &= np.repeat(masks[selectors], counts)
    values[values == ESCAPE] = escapes
    return values


def _choose_selectors(fields: np.ndarray, block_size: int) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    selectors = np.full(len(fields), len(COUNTS) - 1, np.uint8)
    left_in_block = np.resize(np.arange(block_size, 0, -1, dtype=np.int32), len(fields))
    max_bits = np.frexp(fields.view(np.int64))[1].astype(np.uint8)
    span = 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1]):
        max_bits = np.maximum(max_bits[: span - count], max_bits[count - span :])
        span = count
        fits = (max_bits <= width) & (left_in_block[: len(max_bits)] >= count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1] = True
    cursors = block_starts
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[~is_start[cursors]]
    return np.flatnonzero(is_start[:-1])


def _field_shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each value within its word.

    uint8 wraparound is safe here because only the differences between indices matter.
    """
    counts = COUNTS[selectors]
    bounds = sizes_to_offsets(counts)
    indices = np.arange(bounds[-1]).astype(np.uint8) - bounds[:-1].astype(
        np.uint8
    ).repeat(counts)
    return indices * WIDTHS[selectors].repeat(counts)
