"""Score documents with a stupid backoff n-gram language model (Brants et al., 2007).

The model is never loaded in full: it is a distributed n-gram count table, partitioned by hash.

1. Documents are assigned to batches with a bounded number of words.
2. Each batch pre-aggregates its n-gram counts and shuffles them to their partitions. Even a very
   frequent n-gram is sent only once per batch, which avoids hot keys.
3. Each partition explodes its n-grams into rows, aggregates them into the count table, and joins
   them to that table.
4. Matched counts are shuffled back to their batch, where each word is scored by its longest known
   n-gram and the log scores are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from warpweft.llm import ngram_transport as transport
from warpweft.llm.batches import (
    sizes_to_offsets,
    iter_byte_batches,
    offsets_to_segment_ids,
    segment_sums,
    mix64,
)
from warpweft.llm.documents import repartition_if_small, sanitized_text
from warpweft.llm.words import NOT_ALPHANUMERIC, word_count
from warpweft.plans.sizes import MOST_PARTITIONS
from warpweft.plans.skew import deterministic_salt

ORDER = 3
BACKOFF = 0.4
BATCH_WORDS = 2**21

_RUN_SCHEMA = f"batch int, part int, {transport.RUN_FIELDS}"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backed_off long, log10_score double"
)

# Keep partitions small: Spark aggregates much faster when its hash table is only a few megabytes.
_PARTS_PER_BATCH = 8


def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    batch_words: int = BATCH_WORDS,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_unseen, n_backed_off, log10_score, perplexity)`` for each row.

    The model counts all n-grams up to length ``order`` in ``training``. If ``training`` is omitted,
    rows are scored leave-one-out, since a row scored against its own counts would never back off.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's
    context (the total word count for a unigram), multiplied by ``backoff`` for each context word
    dropped. An out-of-vocabulary word backs off once more, to ``1 / (total word count + 1)``.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. N-grams
    are identified by 64-bit hashes and are not pruned. ``batch_words`` does not affect the scores.

    A null or empty text has no words, a score of 0 and a null perplexity. Duplicate rows contribute
    to each other's counts, rows with null ids are scored normally, other columns are ignored, and
    empty input returns no rows.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_words = _count_words(docs)
    n_training_words = n_words if training is None else _count_words(training)
    max_words = max(n_words, n_training_words)
    n_batches = max(max_words // batch_words + 1, cores)
    n_parts = min(
        _PARTS_PER_BATCH * max_words // batch_words + 1, MOST_PARTITIONS // order
    )
    model = _NgramModel(
        order, backoff, n_parts, n_training_words, leaves_one_out=training is None
    )

    batches = _assign_batches(docs, n_batches)
    ngrams = _explode_ngrams(batches, model)
    if training is None:
        # Each batch computes its own counts locally, so look up only those from other batches.
        counts = _aggregate_ngram_counts(ngrams).filter("n_batches > 1")
        count_expr = "total - count AS count"
    else:
        training_ngrams = _explode_ngrams(_assign_batches(training, n_batches), model)
        counts = _aggregate_ngram_counts(training_ngrams)
        count_expr = "total AS count"
    matched = _join_counts(
        ngrams, counts, fits_memory=max_words <= n_parts * batch_words
    )
    matched = matched.selectExpr("part", "batch", "slot", count_expr).coalesce(
        n_batches
    )
    lookup_results = transport.pack_lookup_results(matched)
    lookup_results = lookup_results.repartitionById(
        min(n_batches, MOST_PARTITIONS), "batch"
    )

    cogrouped = batches.groupBy("batch").cogroup(lookup_results.groupBy("batch"))
    scores = cogrouped.applyInArrow(
        lambda batch, results: model.scores(batch, results), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _count_words(docs: DataFrame) -> int:
    return (
        docs.select(F.sum(word_count(sanitized_text(), NOT_ALPHANUMERIC))).first()[0]
        or 0
    )


def _assign_batches(docs: DataFrame, n_batches: int) -> DataFrame:
    """Pack each row's words and partition by ``batch``, salting to spread duplicate rows."""
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    batch_id = pmod(xxhash64("text", deterministic_salt(texts)), n_batches).cast("int")
    packed = transport.pack_words(col("text"), NOT_ALPHANUMERIC).alias("packed")
    batches = repartition_if_small(texts.withColumn("batch", batch_id)).select(
        "doc_id", packed, "batch"
    )
    return batches.repartitionById(min(n_batches, MOST_PARTITIONS), "batch")


def _explode_ngrams(batches: DataFrame, model: _NgramModel) -> DataFrame:
    """Return one row per distinct n-gram per batch, partitioned by n-gram length and hash."""
    runs = batches.groupBy("batch").applyInArrow(
        lambda batch: model.runs(batch), _RUN_SCHEMA
    )
    partitioned = runs.repartitionById(model.order * model.n_parts, "part")
    return transport.explode_runs(partitioned, "part", "batch")


def _aggregate_ngram_counts(ngrams: DataFrame) -> DataFrame:
    return ngrams.groupBy("part", "gram").agg(
        F.sum("count").alias("total"), count("batch").alias("n_batches")
    )


def _join_counts(ngrams: DataFrame, counts: DataFrame, fits_memory: bool) -> DataFrame:
    """Join per partition: a hash join if partitions are no larger than a batch, else sort-merge.

    Spark's fastest join path needs the join key to fit in eight bytes, so the join uses a truncated
    hash and then filters on the full hash.
    """
    short_hash = expr("int(gram & 2147483647)")
    count_table = counts.withColumn("short", short_hash).withColumnRenamed(
        "gram", "counted"
    )
    count_table = count_table.hint("shuffle_hash" if fits_memory else "merge")
    joined = ngrams.withColumn("short", short_hash).join(count_table, ["part", "short"])
    return joined.filter("gram ^ counted = 0")


@dataclass(frozen=True)
class _NgramModel:
    """Settings and kernels for counting and scoring, with ``n_parts`` partitions per order."""

    order: int
    backoff: float
    n_parts: int
    n_counted: int
    leaves_one_out: bool

    def runs(self, batch: pa.Table) -> pa.Table:
        """Encode a batch's distinct n-grams as one sorted run per length and partition."""
        batch_id, runs = batch["batch"][0].as_py(), []
        for n, _, hashes in self._ngrams(*_hash_words(batch)):
            ngrams, counts = np.unique(hashes, return_counts=True)
            offsets = self._part_bounds(ngrams)
            part_ids = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            keys = {
                "batch": np.full_like(part_ids, batch_id),
                "part": part_ids * self.order + n - 1,
            }
            runs.append(
                pa.table(
                    keys | transport.encode_runs(ngrams, counts, np.unique(offsets))
                )
            )
        return pa.concat_tables(runs)

    def scores(self, batch: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Score each word from the unigram up, with longer known n-grams taking precedence."""
        words, offsets = _hash_words(batch)
        row_ids = offsets_to_segment_ids(offsets).astype(np.int32)
        n_words = np.diff(offsets)
        context_counts = (self.n_counted - n_words * self.leaves_one_out)[row_ids]
        scores = 1 / (context_counts + 1)
        backed_off = np.zeros(len(words), bool)
        for n, ends_ngram, hashes in self._ngrams(words, offsets):
            counts = np.zeros(len(words), np.int64)
            counts[ends_ngram] = self._counts(
                n, hashes, row_ids[ends_ngram], lookup_results
            )
            is_unseen = ends_ngram & (counts == 0)
            np.divide(
                counts,
                context_counts,
                out=scores,
                where=(counts > 0) & (context_counts > 0),
            )
            np.multiply(scores, self.backoff, out=scores, where=is_unseen)
            backed_off |= is_unseen
            context_counts = np.roll(counts, 1)
            if n == 1:
                n_unseen = segment_sums(is_unseen, offsets, np.int64)
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_unseen": n_unseen,
                "n_backed_off": segment_sums(backed_off, offsets, np.int64),
                "log10_score": segment_sums(np.log10(scores), offsets),
            }
        )

    def _ngrams(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield each n, a mask of words that end an n-gram within a text, and the n-gram hashes."""
        hashes = words
        ends_ngram = np.ones(len(words), bool)
        for n in range(1, self.order + 1):
            yield n, ends_ngram, hashes[ends_ngram]
            hashes = mix64(np.roll(hashes, 1)) + words
            ends_ngram = np.roll(ends_ngram, 1)
            ends_ngram[offsets[offsets < len(words)]] = False

    def _counts(
        self, n: int, hashes: np.ndarray, row_ids: np.ndarray, lookup_results: pa.Table
    ) -> np.ndarray:
        """Return the model's count for each n-gram of length ``n`` in a batch."""
        sort_indices, hashes = _sort_hashes(hashes)
        is_new_ngram = _differs_from_previous(hashes)
        batch_counts = _run_lengths_from_starts(is_new_ngram)
        totals = batch_counts * self.leaves_one_out
        part_offsets = self._part_bounds(hashes[is_new_ngram])
        for part_id, payload in zip(
            lookup_results["part"].to_pylist(), lookup_results["answer"].to_pylist()
        ):
            if part_id % self.order == n - 1:
                slots, remote_counts = transport.unpack_lookup_result(payload)
                totals[part_offsets[part_id // self.order] + slots] += remote_counts
        totals = totals.repeat(batch_counts)
        if self.leaves_one_out:
            doc_counts = _run_lengths_from_starts(
                is_new_ngram | _differs_from_previous(row_ids[sort_indices])
            )
            totals -= doc_counts.repeat(doc_counts)
        counts = np.empty_like(totals)
        counts[sort_indices] = totals
        return counts

    def _part_bounds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the offsets that split sorted n-gram hashes into hash-range partitions."""
        lower_bounds = np.arange(self.n_parts, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.n_parts
        )
        return np.append(np.searchsorted(ngrams, lower_bounds), len(ngrams))


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted hashes.

    ``np.sort`` is many times faster than ``np.argsort``, so the first pass packs each index into
    the low bits of its hash. The final argsort then runs on nearly sorted data.
    """
    mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    indices = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(int)
    hashes = hashes[indices]
    final_order = np.argsort(hashes, kind="stable")
    return indices[final_order], hashes[final_order]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _run_lengths_from_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(np.append(is_run_start, True)))


def _hash_words(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = [], []
    for packed in iter_byte_batches(batch["packed"].combine_chunks()):
        words = transport.unpack_words(packed)
        hashes.append(words.hashes())
        sizes.append(np.diff(words.bounds))
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes))
