"""Tests for source mixing: per-source targets, block scheduling and output contents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm import plain
from tests.llm.corpora import make_edge_case_rows, table
from tests.support import configured, rows
from warpweft.llm.mix_schedule import allocate_quotas, permute, compute_source_targets
from warpweft.llm.mixing import mix_sources

WEIGHTS = {"big": 1, "mid": 2, "tiny": 5, None: 1}


def docs_with_unique_words(spark):
    """Build documents in which each word is a unique ``doc_id:position`` string."""
    sources = ["big"] * 14 + ["mid"] * 3 + ["tiny", None, None, "unwanted"]
    texts = [" ".join(f"{n}:{pos}" for pos in range(n % 50)) for n in range(600)]
    docs = [(n, text, None, sources[n % len(sources)]) for n, text in enumerate(texts)]
    return table(spark, "documents", docs)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        docs_with_unique_words(spark), WEIGHTS, block_words=16, shard_blocks=50
    )


def test_targets_redistribute_excess_from_capped_sources():
    assert compute_source_targets([100, 100, 100], [5, 2, 1], 320, 3) == [200, 80, 40]
    assert compute_source_targets([10, 100, 890, 0], [5, 2, 1, 5], 1000, 3) == [
        30,
        300,
        670,
        0,
    ]
    assert compute_source_targets([10, 990], [1, 0], 1000, 3) == [30, 0]
    with pytest.raises(ValueError, match="weights"):
        compute_source_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_different_keys_produce_different_permutations(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(indices, sizes, np.full(size, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(indices)
    assert size < 64 or (
        (first != second).mean() > 0.9 and (first != indices).mean() > 0.9
    )


def test_allocations_sum_to_quotas_with_multinomial_variance():
    quotas = np.array([60_000, 0, 39_990, 15])
    offsets, allocations = map(
        np.array, zip(*allocate_quotas(quotas, 100, np.random.default_rng(0)))
    )
    assert (
        allocations.sum(axis=0).tolist() == quotas.tolist() and allocations.min() >= 0
    )
    assert allocations.sum(axis=1).tolist() == [100] * 1000 + [5]
    assert np.array_equal(offsets, allocations.cumsum(axis=0) - allocations)
    assert allocations[:-1, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.2)


def test_sources_meet_targets_within_repetition_limit(mix):
    usage = mix.usage().collect()
    words_by_source = Counter()
    for row in usage:
        words_by_source[row.source] += row.taken
    assert words_by_source == {row.source: round(row.target) for row in usage}
    assert sum(words_by_source.values()) == pytest.approx(
        sum(row.size for row in usage), abs=2
    )
    assert (
        words_by_source["unwanted"] == 0
        and words_by_source[None] == words_by_source["big"] < words_by_source["mid"]
    )
    assert all(row.taken <= 3 * row.size for row in usage) and len(usage) == 600
    assert all(
        row.taken == 3 * row.size for row in usage if row.source in ("tiny", "mid")
    )


def test_block_contents_match_spans_and_usage(mix):
    blocks = {(row.shard, row.slot): row.words for row in mix.blocks().collect()}
    assert sorted(blocks) == [divmod(block_idx, 50) for block_idx in range(len(blocks))]
    assert sum(len(words) != 16 for words in blocks.values()) <= 3 * len(WEIGHTS)
    for span in mix.spans().collect():
        words = blocks[span.shard, span.slot][span.offset : span.offset + span.n_words]
        assert words == [
            f"{span.doc_id}:{span.first_word + n}" for n in range(span.n_words)
        ]
    word_counts = Counter(word for words in blocks.values() for word in words)
    words_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_by_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    middle_word_counts = Counter(
        {n: word_counts[f"{n}:{n % 50 // 2}"] for n in range(600)}
    )
    assert (
        Counter(row.doc_id for row in mix.documents().collect()) == middle_word_counts
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    def collect_spans(docs, seed):
        return rows(
            mix_sources(
                docs, WEIGHTS, block_words=16, shard_blocks=50, seed=seed
            ).spans()
        )

    with configured(spark, "spark.sql.shuffle.partitions", "19"):
        repartitioned_spans = collect_spans(
            docs_with_unique_words(spark).repartition(7), seed=0
        )
    assert (
        repartitioned_spans
        == rows(mix.spans())
        != collect_spans(docs_with_unique_words(spark), seed=1)
    )


def test_mix_includes_edge_case_rows_and_cycles_weights_by_source_name(
    odd_docs, shuffled
):
    mix = mix_sources(odd_docs, [5, 2, 1], share=0.01)
    sizes = Counter()
    words_by_source = Counter()
    for _, text, _, source, _ in make_edge_case_rows():
        sizes[source] += len(plain.split_on_whitespace(text))
    names = ["", "s0", "s1", "s2", "é", None]
    targets = compute_source_targets(
        [sizes[name] for name in names], [5, 2, 1] * 2, sizes.total() / 100, 3
    )
    usage = mix.usage().collect()
    for row in usage:
        words_by_source[row.source] += row.taken
        assert row.source_size == sizes[row.source] and row.taken <= 3 * row.size
    assert [words_by_source[name] for name in names] == list(map(round, targets))
    assert Counter(row.doc_id for row in usage) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    mixed_df = mix.documents()
    assert mixed_df.dtypes == odd_docs.dtypes and set() < set(rows(mixed_df)) < set(
        rows(odd_docs)
    )


def test_duplicate_rows_are_all_mixed_and_spread_across_partitions(spark, shuffled):
    unique_rows = [(n, "x y", None, "s") for n in range(50)]
    duplicate_rows = [(None, "a b c", None, "s")] * 20_000 + [
        (None, " ", None, "s")
    ] * 1025
    mix = mix_sources(
        table(spark, "documents", unique_rows + duplicate_rows),
        [1],
        share=2,
        block_words=64,
    )
    usage = Counter(rows(mix.usage().select("size", "taken")))
    assert usage == {(3, 6): 20_000, (2, 4): 50, (0, 0): 1025}
    word_counts = Counter(word for row in mix.blocks().collect() for word in row.words)
    assert word_counts == {"a": 40_000, "b": 40_000, "c": 40_000, "x": 100, "y": 100}
    texts, partition_ids = zip(
        *mix.documents().select("text", spark_partition_id()).collect()
    )
    assert Counter(texts) == {"a b c": 40_000, "x y": 100}
    assert max(Counter(partition_ids).values()) < 0.5 * len(partition_ids)


def test_empty_input_returns_empty_mix(no_docs):
    mix = mix_sources(no_docs, [5, 2, 1])
    assert mix.usage().isEmpty() and mix.blocks().isEmpty()
