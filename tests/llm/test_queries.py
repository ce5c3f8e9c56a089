"""Tests for queries on the sample corpus against reference SQL, reference code or labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm import plain
from tests.llm.corpora import SCHEMAS, read_rows, write_corpus
from tests.support import get_query_plan, rows
from warpweft.catalog import get_reference_sql
from warpweft.llm import queries
from warpweft.llm.__main__ import main
from warpweft.llm.recipe import COUNTING_TOKENIZER, OUTPUT_TOKENIZER

CLASSIFIERS = [queries.toxicity_scores, queries.quality_scores, queries.languages]


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return read_rows(sample_dir, "documents")


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.exact_duplicates])
def test_query_matches_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    result_df = query(spark, sample_dir)
    expected = conn.sql(get_reference_sql(query))
    assert result_df.columns == expected.columns and rows(result_df) == sorted(
        expected.fetchall()
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )


def test_token_counts_cli(spark, sample_dir, tmp_path, corpus):
    main(["token_counts", sample_dir, str(tmp_path / "counts")], spark)
    expected = [
        (*row, row[2] > 4096) for row in plain.token_counts(corpus, COUNTING_TOKENIZER)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "counts"))) == sorted(expected)


def test_packed_token_ids(spark, sample_dir, corpus):
    expected = [
        row[:4] for row in plain.token_stream(corpus, OUTPUT_TOKENIZER, end_id=0)
    ]
    assert rows(queries.packed_token_ids(spark, sample_dir)) == expected


def test_simhash_groups(spark, sample_dir, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in plain.simhash_groups(corpus)
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == sorted(expected)


def test_source_mix(spark, sample_dir, corpus):
    mix = queries.source_mix(spark, sample_dir)
    sizes = sorted(
        (doc_id, len(plain.split_on_whitespace(text))) for doc_id, text, *_ in corpus
    )
    assert rows(mix.filter("taken <= 3 * size").select("doc_id", "size")) == sizes
    source_totals = rows(mix.groupBy("source", "target").agg(F.sum("taken")))
    assert all(abs(target - actual) <= 0.5 for _, target, actual in source_totals)
    assert sum(target for _, target, _ in source_totals) == pytest.approx(
        sum(n for _, n in sizes)
    )


def test_trigram_scores(spark, sample_dir, corpus):
    score_rows = queries.trigram_scores(spark, sample_dir).collect()
    rounded = Counter((*counts, round(score, 4)) for *counts, score, _ in score_rows)
    assert rounded == Counter(plain.backoff_scores(corpus))


@pytest.mark.parametrize(
    ("query", "table", "label", "predicted"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted"),
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.languages, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_recall_is_high_for_every_class(
    spark, sample_dir, query, table, label, predicted
):
    larger_sample_dir = sample_dir.removesuffix("0.001") + "0.1"
    labels_df = spark.read.parquet(f"{larger_sample_dir}/{table}.parquet")
    held_out_df = (
        query(spark, larger_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = rows(
        held_out_df.groupBy(label).agg(expr(f"avg(int({label} = {predicted}))"))
    )
    assert len(recalls) > 1 and all(recall > 0.9 for _, recall in recalls), recalls


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_scores_are_independent_of_source_and_held_out_labels(
    spark, sample_dir, tmp_path, corpus, query
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def collect_scores(data_dir):
        return dict(query(spark, data_dir).select("doc_id", "score").collect())

    docs = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang, None, n_chars)
        for doc_id, text, lang, _, n_chars in reversed(corpus)
    ]
    labels = read_rows(sample_dir, "labels")
    labels = [
        (n, quality ^ is_held_out(n), toxic ^ is_held_out(n))
        for n, quality, toxic in labels
    ]
    modified_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert collect_scores(modified_dir) == pytest.approx(collect_scores(sample_dir))
