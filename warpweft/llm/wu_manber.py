"""Wu-Manber multi-pattern byte string search ("A fast algorithm for multi-pattern searching").

A window the length of the shortest pattern slides over the text. Its suffix block indexes a shift
table, which gives the distance it can advance without missing a match. When the shift is zero, the
suffix hash selects a bucket of patterns, and those with a matching prefix hash are compared with
the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from warpweft.llm.batches import sliding_uint64_view

# Patterns are grouped by length at these boundaries and searched separately, so that one short
# pattern does not limit the shift distance for all the others.
_LENGTH_CLASSES = [8, 16, 32]
_MAX_WINDOW_BYTES = 64

# The text is split into segments whose windows all advance in one vectorized NumPy operation.
_SEGMENT_BYTES = 256

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Finds all matches of all patterns, including overlapping ones. Patterns must be non-empty."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        length_classes = np.digitize(list(map(len, patterns)), _LENGTH_CLASSES)
        self._tables = [
            _PatternTables(patterns, np.flatnonzero(length_classes == c))
            for c in np.unique(length_classes)
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and pattern index of each match."""
        words = sliding_uint64_view(text)
        matches = (
            match for tables in self._tables for match in tables.find(text, words)
        )
        positions, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        return positions, pattern_ids


class _PatternTables:
    """Shift table and hash buckets for patterns of similar length."""

    def __init__(self, patterns: Sequence[bytes], pattern_ids: np.ndarray) -> None:
        self._patterns = patterns
        self._window = min(
            min(len(patterns[pattern_id]) for pattern_id in pattern_ids),
            _MAX_WINDOW_BYTES,
        )
        self._block = min((self._window + 1) // 2, 8)
        self._last_block = self._window - self._block
        n_blocks = len(pattern_ids) * (self._last_block + 1)
        self._bits = min(max((16 * n_blocks).bit_length(), 16), 26)

        prefix_words = sliding_uint64_view(
            b"".join(patterns[pattern_id][: self._window] for pattern_id in pattern_ids)
        )
        starts = np.arange(len(pattern_ids)) * self._window
        self._shifts = np.full(2**self._bits, self._last_block + 1, np.uint8)
        # Shifts decrease as the offset grows, so the last write to each slot is its minimum.
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(prefix_words[starts + offset])] = (
                self._last_block - offset
            )

        keys = self._bucket_keys(prefix_words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = pattern_ids[order]

    def find(self, text: bytes, words: np.ndarray) -> Iterator[tuple[int, int]]:
        candidates = self._stops(words, len(text) - self._window + 1)
        keys = self._bucket_keys(words, candidates)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        for position, start, end in np.column_stack(
            [candidates, bucket_starts, bucket_ends]
        )[bucket_starts < bucket_ends]:
            for pattern_id in self._numbers[start:end].tolist():
                if text.startswith(self._patterns[pattern_id], position):
                    yield position, pattern_id

    def _stops(self, words: np.ndarray, n_windows: int) -> np.ndarray:
        """Return candidate match positions: the start offsets of windows with a zero shift."""
        cursors = np.arange(0, n_windows, _SEGMENT_BYTES)
        limits = np.minimum(cursors + _SEGMENT_BYTES, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words[cursors + self._last_block])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash(blocks, self._block, self._bits)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (the bucket ID, high bits) and prefix hash into one key."""
        prefix_hashes = _hash(words[starts], self._block, 32)
        return self._slots(words[starts + self._last_block]) << 32 | prefix_hashes


def _hash(words: np.ndarray, n_bytes: int, bits: int) -> np.ndarray:
    """Hash the first ``n_bytes`` of each 64-bit word."""
    return (
        (words & np.uint64(256**n_bytes - 1)) * _GOLDEN_RATIO >> (64 - bits)
    ).view(np.int64)
