"""Tests for size-based batching and vectorized word splitting on byte buffers."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import rows
from warpweft.llm.batches import (
    balanced_slices,
    flatten_strings,
    segment_sums,
    strings_from_offsets,
)
from warpweft.llm.documents import select_texts
from warpweft.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words

TEXTS = st.lists(
    st.text("aZ9é _\n\v\x00\x1c\u00a0", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 60))
def test_balanced_slices_cover_each_item_once_and_stay_near_limit(sizes, limit):
    batches = [
        sizes[batch_slice] for batch_slice in balanced_slices(np.array(sizes), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) - max(batch) <= limit for batch in batches)


@settings(deadline=None)
@given(TEXTS)
def test_flatten_strings_round_trips_sliced_array(texts):
    assert (
        strings_from_offsets(
            *flatten_strings(pa.array(["cut", *texts, "off"])[1:-1])
        ).tolist()
        == texts
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_reference(texts):
    def split(separators):
        words = Words.of(pa.array(texts), separators)
        tokens = [words.data[a + 1 : b].tobytes() for a, b in pairwise(words.gaps)]
        assert (
            len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
            == len(set(words.hashes()))
        )
        return [tokens[a:b] for a, b in pairwise(words.bounds)]

    assert split(WHITE_SPACE) == [text.encode().lower().split() for text in texts]
    assert split(NOT_ALPHANUMERIC) == list(map(plain.alphanumeric_words, texts))


def test_word_hash_depends_on_every_byte_and_length():
    words = {"\0" * n for n in range(1, 30)}
    words |= {
        "a" * pos + "b" + "a" * (n - pos) for n in range(30) for pos in range(n + 1)
    }
    assert len(set(Words.of(pa.array(words), WHITE_SPACE).hashes() >> 32)) == len(words)


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Deliberately corrupted for the test.
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert rows(select_texts(invalid_df)) == [(0, "a\ufffdb")]
