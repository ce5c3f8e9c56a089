"""Test Stupid Backoff scores against an in-memory n-gram reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table
from tests.support import get_query_plan
from warpweft.llm.backoff import backoff_scores
from warpweft.llm.ngram_transport import pack_answer, unpack_lookup_result

TEXTS = [generate_text(seed % 50, seed) + " the same old ending" for seed in range(70)]


def collect_scores(docs, *args, **kwargs) -> Counter:
    rows = backoff_scores(docs, *args, **kwargs).collect()
    return Counter((*counts, round(score, 4)) for *counts, score, _ in rows)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 2**62)), min_size=1
    )
)
def test_lookup_result_round_trips_slots_and_counts(pairs):
    assert list(zip(*unpack_lookup_result(pack_answer(*np.array(pairs).T)))) == pairs


def test_scores_match_hand_computed_example(spark):
    actual = backoff_scores(
        documents(spark, ["A b, d x"]), documents(spark, ["a b c", "b d a"])
    )
    expected = 2 / 6 * (1 / 2) * (0.4 * 1 / 2) * (0.4**3 / 7)
    assert actual.first() == pytest.approx(
        (0, 4, 1, 2, math.log10(expected), expected**-0.25)
    )


def test_leave_one_out_scores_match_reference_on_edge_cases(odd_docs):
    assert collect_scores(odd_docs) == Counter(
        plain.backoff_scores(make_edge_case_rows())
    )


@pytest.mark.parametrize(("order", "batch_words"), [(1, 2**21), (3, 400), (5, 2**21)])
def test_scores_match_reference_across_ngram_orders_and_batch_sizes(
    spark, order, batch_words
):
    actual = collect_scores(
        documents(spark, TEXTS), order=order, batch_words=batch_words
    )
    assert actual == Counter(plain.backoff_scores(list(enumerate(TEXTS)), order=order))


def test_oversized_partitions_fall_back_to_sort_merge_join(spark):
    with mock.patch("warpweft.llm.backoff.MOST_PARTITIONS", 6):
        assert "SortMergeJoin" in get_query_plan(
            backoff_scores(documents(spark, TEXTS), batch_words=300)
        )
        actual = collect_scores(documents(spark, TEXTS), batch_words=300)
    assert actual == Counter(plain.backoff_scores(list(enumerate(TEXTS))))


@pytest.mark.parametrize("training", [TEXTS, []], ids=["filled", "empty"])
def test_uses_only_training_corpus_counts_when_provided(spark, odd_docs, training):
    expected = plain.backoff_scores(make_edge_case_rows(), list(enumerate(training)))
    assert collect_scores(odd_docs, documents(spark, training)) == Counter(expected)


def test_duplicate_rows_are_distributed_across_batches(spark):
    scores = backoff_scores(table(spark, "documents", [(7, "a b")] * 1000))
    by_partition = scores.groupBy(spark_partition_id(), "perplexity").count().collect()
    assert all(
        n < 400 and perplexity == pytest.approx(2**0.5)
        for _, perplexity, n in by_partition
    )


def test_texts_ngrams_and_lookup_results_are_each_shuffled_once(spark, sample_dir):
    scores = backoff_scores(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    scores.collect()
    plan, _ = get_query_plan(scores).split("== Initial Plan ==")
    assert (
        plan.count("- Exchange shufflepartitionid") == 3
        and "ENSURE_REQUIREMENTS" not in plan
    )


def test_null_text_has_null_perplexity_and_empty_input_returns_no_rows(spark, no_docs):
    assert backoff_scores(documents(spark, [None])).first() == (0, 0, 0, 0, 0.0, None)
    assert backoff_scores(no_docs).isEmpty()
