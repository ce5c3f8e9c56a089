"""Near-duplicate detection with SimHash (Charikar, 2002).

Similar texts get fingerprints that differ in only a few bits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh64_intdigest

from warpweft.graphs.components import find_components
from warpweft.llm.batches import (
    apply_kernel,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from warpweft.llm.documents import repeat_rows, row_key, select_texts
from warpweft.llm.hamming import find_hamming_edges
from warpweft.llm.words import WHITE_SPACE, Words
from warpweft.plans.lineage import materialize
from warpweft.plans.skew import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SHINGLES_PER_BATCH = 2**16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is a sequence of
    ``shingle_words`` words joined by spaces, or the whole text if it is shorter, and is hashed
    with XXH64. Every occurrence of a shingle counts. A text without words has fingerprint 0.
    """
    return apply_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is
    the smallest id in the connected component. The edge search is exact. Fingerprints are
    deduplicated first, so a group of copies costs the same as one text.

    Null and empty texts have fingerprint 0 and so form one group. Duplicate rows each get a
    result. A row with a null id is grouped like any other, and ``component_id`` is null only if
    no member has an id. Other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    representatives = lookup(groups, _select_representatives(groups), ["group"])
    components = representatives.select(
        "fingerprint", col("key.doc_id").alias("component_id")
    )
    joined = lookup(
        doc_fingerprints.select("key.doc_id", "fingerprint"),
        components,
        ["fingerprint"],
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by the
    smallest text hash.
    """
    _, groups = _group_fingerprints(docs, shingle_words, max_distance)
    return repeat_rows(
        docs,
        row_key(),
        _select_representatives(groups).select("key", lit(1).alias("n_copies")),
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's smallest row key and group."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        select_texts(docs).select(row_key().alias("key"), fingerprint)
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    )
    components = find_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    groups = distinct.join(components, col("fingerprint") == col("i"), "left").select(
        "fingerprint", "first_key", coalesce("component", "fingerprint").alias("group")
    )
    return doc_fingerprints, materialize(groups)


def _select_representatives(groups: DataFrame) -> DataFrame:
    return groups.groupBy("group").agg(F.min("first_key").alias("key"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, WHITE_SPACE)
    data = words.data.tobytes()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    row_ids = offsets_to_segment_ids(sizes_to_offsets(n_shingles))
    starts = words.gaps[first_words] + 1
    stops = words.gaps[
        np.minimum(first_words + shingle_words, words.bounds[row_ids + 1])
    ]

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(row_ids), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:stop], SEED) for start, stop in spans], "<u8"
        )
        # A histogram of byte values takes an eighth of the work of counting each bit separately.
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                row_ids[batch] * 256 + values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))
