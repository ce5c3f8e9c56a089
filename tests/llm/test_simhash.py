"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import get_query_plan, rows
from warpweft.llm import hamming
from warpweft.llm.hamming import LANE_SIZE, find_hamming_edges, lane_masks
from warpweft.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from warpweft.plans.sizes import literal_frame


def collect_unsigned_groups(docs, *args) -> Counter:
    group_rows = find_near_duplicate_groups(docs, *args).collect()
    return Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in group_rows
    )


def collect_hamming_links(spark, fingerprints, *args) -> list[tuple]:
    fingerprints_df = literal_frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    return rows(find_hamming_edges(fingerprints_df, *args))


def generate_fingerprint_chains() -> set[int]:
    """Generate random walks of fingerprints with steps within or just beyond Hamming distance 3."""
    rng = random.Random(1)
    fingerprints = {0, 7, -1, -8}
    for _ in range(250):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4]))
            )
            fingerprints.add(plain.to_signed_int64(value))
    return fingerprints


def test_edge_case_groups_match_reference(odd_docs, either_plan):
    assert collect_unsigned_groups(odd_docs) == Counter(
        plain.simhash_groups(make_edge_case_rows())
    )


def test_near_duplicates_are_grouped_transitively_with_custom_parameters(spark):
    words = generate_text(7, 300).split()
    texts = [" ".join(words[start:]) for start in range(0, 120, 3)] + [
        generate_text(8),
        generate_text(9),
    ]
    expected = plain.simhash_groups(list(enumerate(texts)), shingle_words=2, radius=6)
    assert 3 <= len({group_id for *_, group_id in expected}) < 10
    assert collect_unsigned_groups(documents(spark, texts), 2, 6) == Counter(expected)


@pytest.mark.parametrize(
    ("lane_size", "tile_size"), [(2**14, 2**11), (2**14, 30), (40, 4)]
)
def test_components_match_reference_across_bucket_and_tile_sizes(
    spark, lane_size, tile_size
):
    fingerprints = generate_fingerprint_chains()
    edges = collect_hamming_links(spark, fingerprints, 3, lane_size, tile_size)
    assert plain.components(edges) == plain.hamming_components(fingerprints, 3)


@pytest.mark.parametrize("n_fingerprints", [0, 10**4, 10**6, 10**9, 5 * 10**10, 10**13])
@pytest.mark.parametrize("radius", [0, 1, 3])
def test_masks_bound_bucket_size_and_cover_all_pairs_within_radius(
    n_fingerprints, radius
):
    masks = lane_masks(n_fingerprints, radius)
    assert max(n_fingerprints >> mask.bit_count() for mask in masks) <= 4 * LANE_SIZE
    flips = [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)]
    masked_flips = np.array(flips, np.uint64)[:, None] & np.array(masks, np.uint64)
    assert (masked_flips == 0).any(axis=1).all()


def test_large_corpus_masks_produce_same_components(spark, monkeypatch):
    masks = lane_masks(10**13, 3)
    fingerprints = generate_fingerprint_chains()
    monkeypatch.setattr(hamming, "lane_masks", lambda *_: masks)
    edges = collect_hamming_links(spark, fingerprints, 3)
    assert len(masks) == 20 and plain.components(edges) == plain.hamming_components(
        fingerprints, 3
    )


def test_dense_component_emits_only_spanning_tree_edges(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(60), 2)]
    edges = collect_hamming_links(spark, fingerprints, 3)
    assert len(edges) == len(fingerprints) - 1 and plain.components(edges) == {
        frozenset(fingerprints)
    }


def test_dedup_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and set(rows(deduped_df)) <= set(
        rows(odd_docs)
    )
    expected_groups = {
        (fingerprint, group_id)
        for _, fingerprint, group_id in plain.simhash_groups(make_edge_case_rows())
    }
    assert Counter(
        (plain.simhash(row[1]), row[0]) for row in rows(deduped_df)
    ) == Counter(expected_groups)


def test_dedup_shuffles_text_only_once(odd_docs, shuffled):
    plan = get_query_plan(drop_near_duplicates(odd_docs))
    assert (
        plan.count("Exchange hashpartitioning(key") == 2
        and "hashpartitioning(cast" not in plan
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
