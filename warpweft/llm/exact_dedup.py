"""Exact deduplication using polynomial fingerprints and byte-for-byte verification.

A text's fingerprint is the sum of ``byte * base ** position`` modulo each of two primes. Each
chunk contributes its own hash times ``base ** offset``, so the chunks of a very large text can be
hashed in separate tasks and summed. Fingerprints only identify candidate duplicates: each
candidate is then compared with its group's representative (``leader``), chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from warpweft.llm.batches import apply_kernel, flatten_strings, lists_from_offsets
from warpweft.llm.documents import repeat_rows, row_key, select_texts
from warpweft.llm.words import WHITE_SPACE
from warpweft.plans.lineage import MaterializedFrame, materialize, union_all
from warpweft.plans.sizes import partitions_for_frame
from warpweft.plans.skew import lookup

CHUNK_BYTES = 2**16

# The two largest primes below 2 ** 31, and the polynomial base used with both.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 742_938_285

# With bytes below 2 ** 8 and powers below 2 ** 31, the sum over a chunk this size fits in 63 bits.
_MAX_CHUNK_BYTES = 2**24


def find_exact_duplicate_groups(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, and ``text_sha256``
    is the digest of that normalized text. Each group keeps the text with the most code points,
    breaking ties by smallest id. Neither ``chunk_bytes`` nor ``primes`` affects the result, because
    fingerprint collisions are resolved by comparing the bytes.

    Null, empty and blank texts are all duplicates of each other. Null ids rank last in ties. Rows
    with the same id and text each count toward ``group_size`` and get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    return _build_verified_groups(docs, chunk_bytes, primes).select(
        "key.doc_id",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("leader")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return exactly one representative row per duplicate group, preserving all columns."""
    representative_keys = (
        _build_verified_groups(docs, chunk_bytes, PRIMES)
        .filter("key = leader")
        .select("key")
    )
    return repeat_rows(
        docs, row_key(), representative_keys.distinct().withColumn("n_copies", lit(1))
    )


def fingerprint_texts(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Compute ``(key, n_chars, text_sha256, n_bytes, fingerprint)`` for each row in one scan.

    Single-chunk texts are hashed during the scan. Only the chunks of longer texts are shuffled.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"a chunk must have between 1 and {_MAX_CHUNK_BYTES} bytes")
    hasher = _PolynomialHash(primes, chunk_bytes)
    metadata_cols = ["key", "n_chars", "text_sha256", "n_bytes"]
    texts = _select_keyed_texts(docs).select(
        "key", F.length("text").alias("n_chars"), _normalised_text()
    )
    chunks = _explode_chunks(
        texts.withColumn("text_sha256", sha2("normalised", 256)), chunk_bytes
    )
    chunk = col("chunk")
    is_single_chunk = col("n_bytes") <= chunk_bytes
    scanned = chunks.select(
        *metadata_cols,
        "offset",
        hasher.share(when(is_single_chunk, chunk).otherwise(lit(b""))).alias(
            "fingerprint"
        ),
        when(~is_single_chunk, chunk).alias("chunk"),
    )
    with MaterializedFrame(scanned) as materialized:
        unhashed_chunks = materialized.frame.filter(~is_single_chunk)
        unhashed_chunks = unhashed_chunks.repartition(
            partitions_for_frame(materialized.frame), "key", "offset"
        )
        partial_hashes = unhashed_chunks.groupBy(
            *metadata_cols, "offset", hasher.share(chunk).alias("share")
        )
        # Duplicate rows repeat each partial hash. Add each once, then emit the sum for every row.
        combined = (
            partial_hashes.agg(count("*").cast("int").alias("n_rows"))
            .groupBy(*metadata_cols, "n_rows")
            .agg(hasher.total(col("share")).alias("fingerprint"))
            .withColumn(
                "fingerprint", explode(array_repeat("fingerprint", col("n_rows")))
            )
        )
        dfs = (materialized.frame.filter(is_single_chunk), combined)
        return materialize(
            union_all(df.select(*metadata_cols, "fingerprint") for df in dfs)
        )


def _build_verified_groups(
    docs: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Group rows by fingerprint, regrouping any whose text differs from their representative's."""
    pending = fingerprint_texts(docs, chunk_bytes, primes)
    verified = []
    while True:
        candidates = materialize(_with_representatives(pending))
        collisions = _find_hash_collisions(docs, candidates, chunk_bytes)
        if collisions.isEmpty():
            return union_all([*verified, candidates])
        verified.append(
            _with_representatives(
                materialize(pending.join(collisions, "key", "left_anti"))
            )
        )
        pending = materialize(pending.join(collisions, "key", "left_semi"))


def _with_representatives(df: DataFrame) -> DataFrame:
    group_cols = ["n_bytes", "fingerprint"]
    representative = F.min(struct(-col("n_chars"), "key"))["key"]
    groups = df.groupBy(*group_cols).agg(
        representative.alias("leader"), count("*").alias("group_size")
    )
    return lookup(df.withColumn("doc_id", col("key.doc_id")), groups, group_cols)


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of candidates whose chunks differ from their representative's.

    Representatives of large groups are replicated to mitigate join skew.
    """
    members = (
        candidates.filter("group_size > 1").select("key", "doc_id", "leader").distinct()
    )
    texts = (
        _select_keyed_texts(docs)
        .join(members, "key")
        .select(*members.columns, _normalised_text())
    )
    with MaterializedFrame(_explode_chunks(texts, chunk_bytes)) as chunks:
        join_keys = ["leader", "offset"]
        is_representative = col("key") == col("leader")
        reference_chunks = chunks.frame.filter(is_representative).select(
            *join_keys, col("chunk").alias("original")
        )
        chunk_pairs = lookup(
            chunks.frame.filter(~is_representative),
            reference_chunks.dropDuplicates(join_keys),
            join_keys,
        )
        return materialize(chunk_pairs.filter("chunk <> original").select("key"))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(row_key().alias("key"), "text")


def _normalised_text() -> Column:
    whitespace_chars = map(lit, WHITE_SPACE.decode())
    return (
        reduce(replace, whitespace_chars, col("text"))
        .cast("binary")
        .alias("normalised")
    )


def _explode_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``normalised`` into ``chunk`` rows with ``n_bytes``. Empty texts get one chunk."""
    last_offset = greatest(col("n_bytes") - 1, lit(0))
    return (
        df.withColumn("n_bytes", octet_length("normalised"))
        .withColumn("offset", explode(sequence(lit(0), last_offset, lit(chunk_bytes))))
        .withColumn("chunk", substring("normalised", col("offset") + 1, chunk_bytes))
        .drop("normalised")
    )


class _PolynomialHash:
    """Polynomial hash of byte strings modulo several primes below 2 ** 31."""

    def __init__(self, primes: Sequence[int], chunk_bytes: int) -> None:
        self._primes = list(primes)
        self._powers = np.ones((len(primes), 1), np.int64)
        while (n_powers := self._powers.shape[1]) < chunk_bytes:
            next_powers = (self._powers.T * self._shift(n_powers) % self._primes).T
            self._powers = np.ascontiguousarray(np.hstack([self._powers, next_powers]))

    def share(self, chunk: Column) -> Column:
        """Return the partial hash that a chunk at ``offset`` adds to its text's fingerprint."""
        return apply_kernel(self._shares, "array<long>", chunk, col("offset"))

    def total(self, partial_hash: Column) -> Column:
        """Return an order-independent aggregate that sums partial hashes into a fingerprint."""
        return array(
            *(F.sum(partial_hash[i]) % prime for i, prime in enumerate(self._primes))
        )

    def _shift(self, length: int) -> list[int]:
        return [pow(BASE, length, prime) for prime in self._primes]

    def _shares(self, chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        data, buffer_offsets = flatten_strings(chunks)
        chunk_arrays = np.split(data.astype(np.int64), buffer_offsets[1:-1])
        hashes = np.array(
            [self._powers[:, : len(chunk)] @ chunk for chunk in chunk_arrays]
        )
        partial_hashes = (
            hashes
            % self._primes
            * list(map(self._shift, offsets.tolist()))
            % self._primes
        )
        return lists_from_offsets(
            partial_hashes.ravel(), np.arange(len(chunks) + 1) * len(self._primes)
        )
