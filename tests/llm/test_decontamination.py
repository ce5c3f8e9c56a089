"""Tests for Wu-Manber search and the contamination report against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table
from tests.support import rows
from warpweft.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from warpweft.llm.wu_manber import WuManber

BENCHMARK_ITEMS = [
    (9, " ".join(generate_text(2).split()[5:30]).upper()),
    (10, " - ".join(generate_text(2).split()[20:40])),
    (10, " ".join(generate_text(2).split()[60:72])),
    (11, " ".join(generate_text(1, 60_000).split()[-10:])),
    (12, "Two, words!"),
    (13, "école"),
    (14, "x two"),
    (None, generate_text(3)),
    (15, None),
    (16, "?!"),
]


def collect_contamination_report(docs, benchmark, **kwargs) -> Counter:
    def expand_spans(spans):
        assert all(
            current[0] > previous[1] + 1 for previous, current in zip(spans, spans[1:])
        )
        return tuple(pos for first, last in spans for pos in range(first, last + 1))

    report_rows = find_contamination(docs, benchmark, **kwargs).collect()
    return Counter(
        (*counts, expand_spans(spans), tuple(items))
        for *counts, spans, items in report_rows
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=9), min_size=1, max_size=5),
    st.randoms(),
)
def test_wu_manber_finds_all_pattern_occurrences(parts, rng):
    def join_random_parts(max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts))).encode()

    patterns = [join_random_parts(20) for _ in range(6)]
    text = join_random_parts(200)
    positions, pattern_ids = WuManber(patterns).find(text)
    candidates = [
        (pos, pattern_id)
        for pos in range(len(text))
        for pattern_id in range(len(patterns))
    ]
    expected = [
        (pos, pattern_id)
        for pos, pattern_id in candidates
        if text.startswith(patterns[pattern_id], pos)
    ]
    assert sorted(zip(positions.tolist(), pattern_ids.tolist())) == expected


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 3000])
def test_edge_case_contamination_matches_reference_across_shard_sizes(
    spark, odd_docs, shard_bytes
):
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    expected = plain.contamination(make_edge_case_rows(), BENCHMARK_ITEMS)
    assert collect_contamination_report(
        odd_docs, benchmark, shard_bytes=shard_bytes
    ) == Counter(expected)

    clean_df = drop_contaminated(odd_docs, benchmark, shard_bytes=shard_bytes)
    expected_clean = [
        row
        for row, (_, _, n_hit, *_) in zip(make_edge_case_rows(), expected)
        if not n_hit
    ]
    assert clean_df.dtypes == odd_docs.dtypes and 0 < len(expected_clean) < len(
        expected
    )
    assert Counter(row[:5] for row in rows(clean_df)) == Counter(expected_clean)


def test_matches_respect_document_and_word_boundaries(spark):
    texts = ["a b", "c d", "xa b c", "a b cx", "A b c b c d", "a a a a"]
    items = [(1, "a b c d")]
    docs = documents(spark, texts * 20)
    expected = plain.contamination(list(enumerate(texts * 20)), items, window_words=3)
    assert [n_hit for _, _, n_hit, *_ in expected[:6]] == [0, 0, 0, 0, 6, 0]
    assert collect_contamination_report(
        docs, table(spark, "benchmark", items), window_words=3
    ) == Counter(expected)


def test_empty_corpus_or_benchmark_has_no_matches(spark, odd_docs, no_docs):
    assert (
        collect_contamination_report(
            no_docs, table(spark, "benchmark", BENCHMARK_ITEMS)
        )
        == Counter()
    )
    empty_benchmark = table(spark, "benchmark", [])
    assert collect_contamination_report(odd_docs, empty_benchmark) == Counter(
        plain.contamination(make_edge_case_rows(), [])
    )
