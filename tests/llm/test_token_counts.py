"""Tests that token counts and IDs match the tokenizer libraries' output for unsplit texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import rows
from warpweft.llm.token_counts import count_tokens
from warpweft.llm.tokenizing import TokenizerFile, find_safe_split_points

TOKENIZER_NAMES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
] + ["\u180e", "▁"]


def generate_whitespace_edge_cases() -> list[str]:
    """Generate random texts from fragments that tokenizers treat specially near whitespace."""
    parts = [*"  \na'é東7.", "the", "'s", ";\r", "<s>", "<|endoftext|>"]
    rng = random.Random(0)
    return [
        "".join(rng.choices(parts * 6 + WHITESPACE_CHARS, k=rng.randrange(30)))
        for _ in range(3000)
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_edge_case_token_counts_match_library(odd_docs, name):
    actual = rows(count_tokens(odd_docs, TokenizerFile.read(name)))
    assert Counter(actual) == Counter(plain.token_counts(make_edge_case_rows(), name))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_splitting_at_every_safe_point_preserves_counts(spark, name):
    texts = generate_whitespace_edge_cases()
    tokenizer = TokenizerFile.read(name)
    counts_df = count_tokens(
        documents(spark, texts), tokenizer, piece_bytes=1, batch_bytes=2000
    )
    assert rows(counts_df) == plain.token_counts(list(enumerate(texts)), name)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encoding_deduplicated_chunks_preserves_token_ids(name):
    encoder = TokenizerFile.read(name).load()
    for texts in (
        generate_whitespace_edge_cases(),
        ["", ""],
        [generate_text(1, 90_000), "other", generate_text(2, 200_000), ""],
    ):
        actual = pa.chunked_array(encoder.encode(pa.array(texts))).to_pylist()
        assert actual == list(map(plain.library_encoder(name), texts))


def test_splitting_is_enabled_only_for_supported_tokenizers():
    assert [TokenizerFile.read(name).load().can_cut for name in TOKENIZER_NAMES] == [
        True,
        True,
        False,
    ]


def test_split_points_never_follow_whitespace():
    def get_split_points(text):
        return find_safe_split_points(np.frombuffer(text.encode(), np.uint8)).tolist()

    assert get_split_points("ab  é\nc") == [2, 6]
    assert [
        space for space in WHITESPACE_CHARS if get_split_points(f"{space}{space} x")
    ] == []


def test_empty_input_returns_no_counts(no_docs):
    counts_df = count_tokens(no_docs, TokenizerFile.read(TOKENIZER_NAMES[0]))
    assert (
        counts_df.columns == ["doc_id", "n_bytes", "n_tokens"] and counts_df.isEmpty()
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("vocabulary.txt")
