"""Tests for exact deduplication: polynomial fingerprints and duplicate group verification."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import rows
from warpweft.llm.exact_dedup import (
    BASE,
    CHUNK_BYTES,
    PRIMES,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    fingerprint_texts,
)


@pytest.mark.parametrize("chunk_bytes", [CHUNK_BYTES, 100])
def test_edge_case_groups_match_reference(odd_docs, either_plan, chunk_bytes):
    groups_df = find_exact_duplicate_groups(odd_docs, chunk_bytes)
    assert Counter(rows(groups_df)) == Counter(
        plain.exact_groups(make_edge_case_rows())
    )


@pytest.mark.parametrize("chunk_bytes", [1, 37, CHUNK_BYTES])
def test_chunk_hashes_sum_to_full_text_hash(spark, chunk_bytes):
    text = generate_text(1, language="cc")
    indexed_bytes = list(enumerate(text.replace(" ", "").encode()))
    expected = [
        sum(byte * pow(BASE, pos, prime) for pos, byte in indexed_bytes) % prime
        for prime in PRIMES
    ]
    assert (
        fingerprint_texts(documents(spark, [text]), chunk_bytes).first().fingerprint
        == expected
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # Modulo 2, each fingerprint here is just the parity of the text length, forcing collisions.
    texts = ["aaaaac", "aaa aac", "aaaaae", "aaaaae", "caaaaa", "caa  aaa", "aaaaac"]
    groups_df = find_exact_duplicate_groups(
        documents(spark, texts), chunk_bytes=4, primes=[2]
    )
    assert rows(groups_df) == plain.exact_groups(list(enumerate(texts)))


def test_large_group_keeps_longest_text_and_breaks_ties_by_lowest_id(spark, shuffled):
    texts = ["é" + " " * (n % 7) + "b" if n % 2 else f"text {n}" for n in range(3000)]
    duplicates_df = find_exact_duplicate_groups(documents(spark, texts)).filter(
        "group_size > 1"
    )
    assert rows(duplicates_df.groupBy("keep_id", "group_size", "kept").count()) == [
        (13, 1500, False, 1499),
        (13, 1500, True, 1),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    expected_groups = {
        (keep_id, digest)
        for _, keep_id, *_, digest in plain.exact_groups(make_edge_case_rows())
    }
    assert deduped_df.dtypes == odd_docs.dtypes and set(rows(deduped_df)) <= set(
        rows(odd_docs)
    )
    assert Counter(row[0] for row in rows(deduped_df)) == Counter(
        keep_id for keep_id, _ in expected_groups
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_exact_duplicate_groups(no_docs).isEmpty()


def test_rejects_chunk_size_that_could_overflow_hash(no_docs):
    with pytest.raises(ValueError, match="chunk"):
        find_exact_duplicate_groups(no_docs, chunk_bytes=2**25)
