"""Queries that apply each training-data operator to a directory's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from warpweft.llm.backoff import backoff_scores
from warpweft.llm.decontamination import find_contamination
from warpweft.llm.documents import read_corpus_table
from warpweft.llm.exact_dedup import find_exact_duplicate_groups
from warpweft.llm.language import fit_languages, identify_languages
from warpweft.llm.mixing import mix_sources
from warpweft.llm.quality import fit_quality, score_quality
from warpweft.llm.recipe import (
    CONTEXT_TOKENS,
    COUNTING_TOKENIZER,
    END_ID,
    OUTPUT_TOKENIZER,
    SOURCE_WEIGHTS,
)
from warpweft.llm.simhash import find_near_duplicate_groups
from warpweft.llm.token_counts import count_tokens
from warpweft.llm.token_output import read_token_ids, write_token_ids
from warpweft.llm.tokenizing import TokenizerFile
from warpweft.llm.toxicity import fit_toxicity, score_toxicity
from warpweft.llm.training import is_held_out, select_training_labels
from warpweft.plans.lineage import new_checkpoint_path


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, sf_dir), TokenizerFile.read(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return a row per document."""
    path = new_checkpoint_path(spark, "token-ids")
    write_token_ids(
        _read_documents(spark, sf_dir),
        path,
        TokenizerFile.read(OUTPUT_TOKENIZER),
        END_ID,
    )
    return read_token_ids(spark, path, with_ids=False)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS n, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)),
        lambda k: array_to_string(words[k:k + 9], ' '))) AS run
    FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS k, unnest(list_transform(
        range(1, len(words) - n + 2), lambda k: array_to_string(words[k:k + n - 1], ' '))) AS run
    FROM split JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item, unnest(range(k, k + n)) AS word FROM runs JOIN windows USING (n, run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold."""
    docs = _read_documents(spark, sf_dir)
    labels = select_training_labels(read_corpus_table(spark, sf_dir, "labels"), "toxic")
    return _with_held_out_flag(score_toxicity(docs, fit_toxicity(docs, labels)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its text and its recorded length."""
    docs = _read_documents(spark, sf_dir)
    labels = select_training_labels(
        read_corpus_table(spark, sf_dir, "labels"), "quality"
    )
    return _with_held_out_flag(
        score_quality(docs, fit_quality(docs, labels, metadata=["n_chars"]))
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = _read_documents(spark, sf_dir)
    return _with_held_out_flag(
        identify_languages(
            docs, fit_languages(docs, select_training_labels(docs, "lang"))
        )
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size, doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM normalised
"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicate_groups(_read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mixture the same size as the corpus."""
    return mix_sources(_read_documents(spark, sf_dir), SOURCE_WEIGHTS).usage()


def trigram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return backoff_scores(_read_documents(spark, sf_dir))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _with_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])
