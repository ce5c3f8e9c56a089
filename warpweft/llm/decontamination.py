"""Detect benchmark passages in a corpus to keep test data from leaking into training data.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Both the
corpus and the benchmark are normalized to one space around each word, which reduces word-sequence
matching to byte-string matching.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    nvl,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from warpweft.llm.batches import apply_kernel, lists_from_offsets, concat_ranges
from warpweft.llm.documents import (
    repartition_if_small,
    row_key,
    select_texts,
    sanitized_text,
)
from warpweft.llm.words import NOT_ALPHANUMERIC, Words
from warpweft.llm.wu_manber import WuManber
from warpweft.plans.lineage import MaterializedFrame, materialize, union_all

WINDOW_WORDS = 10
SHARD_BYTES = 2**25

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_HITS_TYPE = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, spans, item_ids)`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each item is split into sliding windows of
    ``window_words`` words; a shorter item forms a single window. Every document word covered by a
    window match is a hit. ``spans`` holds the maximal runs of hits as zero-based ``first_word`` and
    ``last_word`` indices, and ``item_ids`` holds the matched item ids as sorted strings.

    The corpus is scanned in place, with the windows sent to executors in shards of about
    ``shard_bytes``. A larger benchmark costs one extra scan per shard but no extra memory.

    Null and empty texts have no words in either input. Items that share an id, including a null
    id, are treated as one item. Duplicate rows and rows with null document ids are processed
    normally, other columns are ignored, and an empty benchmark produces no hits.
    """
    hits, other_shard_hits = _search_shards(docs, benchmark, window_words, shard_bytes)
    results = select_texts(docs).select(row_key().alias("key"), hits.alias("hits"))
    results = results.select("key", "hits.*")
    if other_shard_hits is not None:
        array_cols = ("hit_words", "item_ids")
        agg_exprs = (
            flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols
        )
        merged_cols = {
            name: array_union(name, nvl(f"more_{name}", name)) for name in array_cols
        }
        results = results.join(
            other_shard_hits.groupBy("key").agg(*agg_exprs), "key", "left"
        ).withColumns(merged_cols)
    return results.select(
        "key.doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        _spans(col("hit_words")).alias("spans"),
        sort_array("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows where :func:`find_contamination` finds no hits, preserving all columns."""
    hits, other_shard_hits = _search_shards(docs, benchmark, window_words, shard_bytes)
    clean_docs = repartition_if_small(docs).filter(size(hits["hit_words"]) == 0)
    if other_shard_hits is None:
        return clean_docs
    packed = clean_docs.select(
        row_key().alias("key"), struct(clean_docs["*"]).alias("row")
    )
    return packed.join(other_shard_hits, "key", "left_anti").select("row.*")


def extract_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct ``(window, item_id)`` pairs, with a space around each word of a window."""
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", col("start"), window_words), " ")
    return (
        items.withColumn("start", explode(starts))
        .select(concat(lit(" "), window, lit(" ")).alias("window"), "item_id")
        .distinct()
    )


def _search_shards(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> tuple[Column, DataFrame | None]:
    """Return a hits column for the first shard, and materialized hits by key for any others."""
    total_bytes = F.sum(octet_length(concat_ws(" ", "window", "item_id")))
    with MaterializedFrame(
        extract_benchmark_windows(benchmark, window_words), size=total_bytes
    ) as windows:
        n_shards = 1 + (windows["size"] or 0) // shard_bytes

        def search_shard(shard: int) -> Column:
            in_shard = pmod(xxhash64("window", "item_id"), n_shards) == shard
            search = _WindowSearch(windows.frame.filter(in_shard).toArrow())
            return apply_kernel(search.hits, _HITS_TYPE, sanitized_text())

        def materialize_hits(shard: int) -> DataFrame:
            results = select_texts(docs).select(
                row_key().alias("key"), inline(array(search_shard(shard)))
            )
            return materialize(results.filter(size("hit_words") > 0))

        other_shard_hits = (
            union_all(map(materialize_hits, range(1, n_shards)))
            if n_shards > 1
            else None
        )
        return search_shard(0), other_shard_hits


def _spans(hit_words: Column) -> Column:
    starts = sort_array(
        array_except(hit_words, transform(hit_words, lambda idx: idx + 1))
    )
    ends = sort_array(
        array_except(hit_words, transform(hit_words, lambda idx: idx - 1))
    )
    return arrays_zip(starts, ends).cast(
        "array<struct<first_word: long, last_word: long>>"
    )


class _WindowSearch:
    """Matcher for one shard of windows that maps matches to word positions and item ids."""

    def __init__(self, windows: pa.Table) -> None:
        grouped = windows.group_by("window").aggregate([("item_id", "list")])
        self._matcher = WuManber(grouped["window"].cast(pa.large_binary()).to_pylist())
        self._n_words = pc.count_substring(grouped["window"], " ").to_numpy() - 1
        self._items = grouped["item_id_list"].combine_chunks()

    def hits(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        positions, window_ids = self._matcher.find(words.data.tobytes())
        starts = np.searchsorted(words.gaps, positions)
        row_ids = np.searchsorted(words.bounds, starts, side="right") - 1
        within_text = starts + self._n_words[window_ids] <= words.bounds[row_ids + 1]
        starts = starts[within_text]
        row_ids = row_ids[within_text]
        window_ids = window_ids[within_text]

        hit_words = np.unique(concat_ranges(starts, self._n_words[window_ids]))
        hit_offsets = np.searchsorted(hit_words, words.bounds)
        hit_words -= np.repeat(words.bounds[:-1], np.diff(hit_offsets))
        item_ids = [set() for _ in range(len(texts))]
        for row_id, window_id in set(zip(row_ids.tolist(), window_ids.tolist())):
            item_ids[row_id].update(self._items[window_id].as_py())
        columns = {
            "n_words": np.diff(words.bounds),
            "hit_words": lists_from_offsets(hit_words, hit_offsets),
            "item_ids": pa.array(list(map(list, item_ids)), pa.list_(pa.string())),
        }
        return pa.record_batch(columns).to_struct_array()
