"""Vectorised word splitting that avoids allocating a Python string per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from warpweft.llm.batches import (
    apply_kernel,
    sizes_to_offsets,
    flatten_strings,
    sliding_uint64_view,
    mix64,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# All non-alphanumeric ASCII characters.
NOT_ALPHANUMERIC = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)


@dataclass(frozen=True)
class Words:
    """A batch's words in one ASCII-lowercased buffer, with a single space around each word.

    Word ``k`` lies between the spaces at ``gaps[k]`` and ``gaps[k + 1]`` of ``data``, and text
    ``t`` spans words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    gaps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split texts into words on runs of ``separators``. A space is always a separator."""
        data, is_word_end, bounds = _mark_word_boundaries(texts, separators)
        keep_mask = (data != SPACE) | is_word_end
        keep_mask[0] = True
        data = data.compress(keep_mask)
        return cls(data, np.flatnonzero(data == SPACE), bounds)

    @classmethod
    def of_spaced(cls, texts: list[bytes]) -> Words:
        """Build an instance from the output of :meth:`spaced_texts`."""
        data = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
        gaps = np.flatnonzero(data == SPACE)
        return cls(
            data, gaps, np.searchsorted(gaps, sizes_to_offsets(list(map(len, texts))))
        )

    def spaced_texts(self) -> list[bytes]:
        """Return each normalised text as bytes, with one space before every word."""
        return [
            self.data[start:stop].tobytes()
            for start, stop in pairwise(self.gaps[self.bounds])
        ]

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash per word. Words of up to 16 bytes are read as two integers."""
        text = self.data.tobytes()
        starts = self.gaps[:-1] + 1
        stops = self.gaps[1:]
        uint64_view = sliding_uint64_view(text)
        lengths = (stops - starts).view(np.uint64)
        hashes = (
            mix64(uint64_view[starts] << 8 * (8 - np.minimum(lengths, 8))) + lengths
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        over_16_bytes = np.flatnonzero(lengths > 16)
        hashes[over_8_bytes] = (
            mix64(hashes[over_8_bytes]) + uint64_view[stops[over_8_bytes] - 8]
        )
        spans = zip(starts[over_16_bytes].tolist(), stops[over_16_bytes].tolist())
        hashes[over_16_bytes] = np.array(
            [xxh64_intdigest(text[a:b]) for a, b in spans], np.uint64
        )
        return mix64(hashes)


def word_count(text: Column, separators: bytes) -> Column:
    """Count the words in a text column, using the same splitting rules as :class:`Words`."""

    def count_words(texts: pa.Array) -> pa.Array:
        *_, bounds = _mark_word_boundaries(texts, separators)
        return pa.array(np.diff(bounds))

    return apply_kernel(count_words, "long", text)


def _mark_word_boundaries(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes, a mask of word-ending spaces, and each text's word offsets.

    Normalisation replaces separators with spaces and lowercases ASCII letters.
    """
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data, bounds = flatten_strings(texts)
    data = np.frombuffer(
        np.insert(data, bounds, SPACE).tobytes().translate(table), np.uint8
    )
    is_space = data == SPACE
    is_word_end = np.concatenate([[False], is_space[1:] > is_space[:-1]])
    text_bounds = bounds + np.arange(len(bounds))
    return (
        data,
        is_word_end,
        np.searchsorted(np.flatnonzero(is_word_end), text_bounds, side="right"),
    )
