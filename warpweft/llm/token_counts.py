"""Exact token counts, computed in byte-balanced batches without returning token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from warpweft.llm.batches import (
    balanced_slices,
    iter_byte_batches,
    flatten_strings,
    segment_sums,
    strings_from_offsets,
)
from warpweft.llm.documents import select_texts
from warpweft.llm.tokenizing import Encoder, TokenizerFile, find_safe_split_points

PIECE_BYTES = 2**11
BATCH_BYTES = 2**20


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    piece_bytes: int = PIECE_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching tokenization of the full text.

    Texts are split at the first safe split point after every ``piece_bytes`` and tokenized in
    batches of about ``batch_bytes``, so tokenizer memory is independent of text length. A span
    with no safe split point is left intact. Neither setting affects the counts.

    Null and empty texts have zero bytes and tokens. Duplicate rows and null ids are counted
    normally, other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    return select_texts(docs).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        _token_count_column(text, tokenizer, piece_bytes, batch_bytes).alias(
            "n_tokens"
        ),
    )


def _token_count_column(
    text: Column, tokenizer: TokenizerFile, piece_bytes: int, batch_bytes: int
) -> Column:
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer.load()
        for texts in batches:
            sub_batches = iter_byte_batches(texts, batch_bytes)
            counts = [
                _count_batch_tokens(encoder, batch, piece_bytes, batch_bytes)
                for batch in sub_batches
            ]
            yield pa.array(np.concatenate(counts))

    return arrow_udf(token_count, "long")(text)


def _count_batch_tokens(
    encoder: Encoder, texts: pa.Array, piece_bytes: int, batch_bytes: int
) -> np.ndarray:
    data, bounds = flatten_strings(texts)
    candidates = find_safe_split_points(data) if encoder.can_cut else bounds
    _, first_in_bucket = np.unique(candidates // piece_bytes, return_index=True)
    splits = np.union1d(bounds, candidates[first_in_bucket])
    pieces = strings_from_offsets(data, splits)
    is_continuation = ~np.isin(splits[:-1], bounds)
    counts = np.zeros(len(pieces), np.int64)
    for batch in balanced_slices(np.diff(splits), batch_bytes):
        counts[batch] = encoder.count(pieces[batch], is_continuation[batch])
    return segment_sums(counts, np.searchsorted(splits, bounds))
