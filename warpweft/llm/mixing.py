"""Mixing sources to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated in a pseudorandom order and split into blocks. A
:class:`~warpweft.llm.mix_schedule.Schedule` assigns a block to each slot of each output shard, and
a join on source and block number fills the slots. Until the text is requested, only keys and
sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from warpweft.llm.documents import (
    explode_copies,
    repartition_if_small,
    repeat_rows,
    row_key,
    sanitized_text,
)
from warpweft.llm.mix_schedule import Schedule, compute_source_targets
from warpweft.llm.words import WHITE_SPACE, word_count
from warpweft.plans.lineage import materialize
from warpweft.plans.sizes import literal_frame, get_shuffle_partitions
from warpweft.plans.skew import lookup

MAX_EPOCHS = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096

# The sources table is collected and broadcast, so a corpus with more sources is rejected.
MAX_SOURCES = 100_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BUCKETS_PER_PARTITION = 16


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mixture:
    """Sample a mixture of ``share`` times the corpus word count, split across sources by weight.

    ``docs`` must also have a ``source`` column. ``weights`` is either a mapping by source name,
    where missing sources get zero weight, or a list cycled over the sources in code point order.
    No word is sampled more than ``max_epochs`` times; a capped source's excess is redistributed
    to the others. Each source meets its target to the nearest word. The result depends only on
    the rows and ``seed``, not on row order, partitioning or the cluster.

    Words are split on ASCII whitespace. Null or empty texts have no words and are never sampled.
    Null is treated as a separate source and sorts last. Duplicate rows and rows with a null id
    are all included, other columns are ignored, and empty input returns an empty mixture.
    """
    spark = docs.sparkSession
    size = word_count(sanitized_text(), WHITE_SPACE).alias("size")
    rows = repartition_if_small(docs.select("doc_id", "text", "source"))
    rows = rows.select(_source_row_key().alias("key"), _source().alias("source"), size)
    rows = materialize(rows.groupBy(*rows.columns).agg(count("*").alias("n_copies")))

    source_stats = rows.groupBy("source").agg(
        _total_words(), F.max("n_copies").alias("n_copies")
    )
    source_stats = source_stats.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    names = [row.source for row in source_stats]
    sizes = [row.words for row in source_stats]
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in names]
    weights = list(islice(cycle(weights), len(names)))
    targets = compute_source_targets(sizes, weights, share * sum(sizes), max_epochs)

    sources = literal_frame(
        spark,
        list(zip(range(len(names)), names, sizes, targets)),
        "source_no long, name string, source_size long, target double",
    )
    rows = rows.join(broadcast(sources), col("source").eqNullSafe(col("name"))).drop(
        "name"
    )
    quotas = np.round(targets).astype(np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
    )
    max_copies = max(max_epochs, 1) * max(
        (row.n_copies for row in source_stats), default=0
    )
    return Mixture(docs, rows, schedule, max_copies)


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture that can be read as blocks, spans, whole documents or a usage report.

    ``sized_rows`` collapses the ``n_copies`` duplicates of a document into one row. They are only
    exploded once their offsets are known, so no single task has to sort or collect them all.
    """

    docs: DataFrame
    sized_rows: DataFrame
    schedule: Schedule
    most_copies: int

    def spans(self) -> DataFrame:
        """Return the document word ranges in each ``(shard, slot)``, each with its ``offset``."""
        columns = ["shard", "slot", "offset", "source", "epoch", "key.doc_id"]
        return (
            self._spans()
            .filter("n_words > 0")
            .select(*columns, "first_word", "n_words")
        )

    def blocks(self) -> DataFrame:
        """Return ``(shard, slot, source, words)``. Only an epoch's last block can be partial."""
        span = struct("shard", "slot", "source", "offset", "first_word", "n_words")
        grouped_spans = self._spans().filter("n_words > 0").groupBy("key", "start")
        doc_spans = materialize(grouped_spans.agg(collect_list(span).alias("spans")))
        join_key = _source_row_key().cast(doc_spans.schema["key"].dataType)
        texts = self.docs.select(join_key.alias("key"), sanitized_text().alias("text"))
        span_words = F.slice("words", col("first_word") + 1, col("n_words")).alias(
            "words"
        )
        sorted_spans = sort_array(collect_list(struct("offset", span_words)))
        return (
            lookup(doc_spans, texts.dropDuplicates(["key"]), ["key"])
            .select(
                "spans", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
            )
            .select("words", inline("spans"))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_spans["words"]).alias("words"))
        )

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` for every corpus row."""
        report_cols = ["key.doc_id", "size", "source_size", "target"]
        zero = lit(0).cast("long")
        nonempty_docs = self._spans().groupBy(*report_cols, "source", "start")
        nonempty_docs = nonempty_docs.agg(
            coalesce(F.sum("n_words"), zero).alias("taken")
        )
        empty_docs = explode_copies(
            self.sized_rows.filter("size = 0"), self.most_copies
        )
        empty_docs = empty_docs.select(*report_cols, zero.alias("taken"), "source")
        return empty_docs.unionByName(nonempty_docs.drop("start"))

    def documents(self) -> DataFrame:
        """Return the mixture as whole rows, with one copy each time a row's middle word is sampled.

        All columns are preserved. Rows with the same id, source and text share one representative.
        """
        midpoint = expr("size div 2 - first_word")
        midpoint_spans = self._spans().filter(
            (midpoint >= 0) & (midpoint < col("n_words"))
        )
        copy_counts = midpoint_spans.groupBy("key").agg(count("*").alias("n_copies"))
        return repeat_rows(self.docs, _source_row_key(), copy_counts, self.most_copies)

    def _spans(self) -> DataFrame:
        """Split documents at block boundaries and left join each span to its block's slots."""
        block_size = self.schedule.block_words
        block_ids = expr(
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        spans = self._packed().withColumn("block", explode(block_ids))
        slots = self.schedule.slots(self.docs.sparkSession)
        start = col("start")
        block_start = col("block") * block_size
        span_start = greatest(start, block_start)
        span_stop = least(
            start + col("size"), block_start + coalesce("block_words", lit(0))
        )
        # Force a sort-merge join: the slots table grows with the corpus, but Spark estimates its
        # size from the small range that generates it.
        return spans.join(
            slots.hint("merge"), ["source_no", "block"], "left"
        ).withColumns(
            {
                "offset": span_start - block_start,
                "first_word": span_start - start,
                "n_words": greatest(span_stop - span_start, lit(0)),
            }
        )

    def _packed(self) -> DataFrame:
        """Return the non-empty rows, each with its ``start`` word offset within its source.

        The running sum is computed per sort key bucket, so a source is never sent to a single task.
        """
        bucket_bits = (
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(self.docs.sparkSession)
        ).bit_length()
        sort_key = xxhash64("key", lit(self.schedule.seed))
        rows = self.sized_rows.filter("size > 0")
        rows = rows.withColumns(
            {"order": sort_key, "bucket": shiftright(sort_key, 64 - bucket_bits)}
        )
        bucket_cols = ["source_no", "bucket"]
        bucket_start = _exclusive_running_sum(
            col("words"), ["source_no"], ["bucket"]
        ).alias("bucket_start")
        buckets = (
            rows.groupBy(*bucket_cols)
            .agg(_total_words())
            .select(*bucket_cols, bucket_start)
        )
        offset_in_bucket = _exclusive_running_sum(
            expr("size * n_copies"), bucket_cols, ["order", "key"]
        )
        with_offsets = rows.join(buckets, bucket_cols).withColumn(
            "start", col("bucket_start") + offset_in_bucket
        )
        copies = explode_copies(with_offsets, self.most_copies)
        return copies.withColumn("start", expr("start + copy * size"))


def _total_words() -> Column:
    return expr("sum(size * n_copies)").alias("words")


def _exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def _source() -> Column:
    return make_valid_utf8(col("source").cast("string"))


def _source_row_key() -> Column:
    return row_key(_source())
