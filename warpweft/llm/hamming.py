"""Exact Hamming-radius search over 64-bit fingerprints, using tiled comparisons in NumPy.

A tile holds fingerprints with the same popcount. The Hamming distance between two fingerprints is
at least the difference of their popcounts, so tile pairs whose popcounts differ by more than the
radius are pruned. The remaining pairs are compared exhaustively with XOR and popcount.

That alone is still quadratic, so large inputs are first split into buckets (the ``lane`` column)
that are tiled independently. If fingerprints are divided into radius + k bit blocks, any two within
the radius match on k whole blocks (Manku et al., 2007). Each fingerprint is assigned to one bucket
per combination of k blocks, keyed by a subset of their bits, so every matching pair shares a
bucket. Larger inputs use a larger k to keep buckets small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from warpweft.plans.lineage import materialize
from warpweft.plans.sizes import get_shuffle_partitions
from warpweft.plans.skew import lookup

LANE_SIZE = 2**14
TILE_SIZE = 2**11

_COMPARISONS_AT_ONCE = 2**16

# Cap the buckets per fingerprint, since each one adds a copy of it to the shuffle.
_MOST_LANES_JOINED = 128


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int = LANE_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(i, j)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` is a materialized DataFrame of distinct ``fingerprint`` values. Each tile pair
    emits a spanning forest of its matches, so dense clusters produce few edges. Buckets hold about
    ``bucket_size`` fingerprints, and large popcount groups are split into tiles of about
    ``tile_size`` for separate tasks. Neither size affects the connected components.
    """
    bucketed = fingerprints.select(
        "fingerprint",
        explode(
            _bucket_keys(lane_masks(fingerprints.count(), radius, bucket_size))
        ).alias("lane"),
        bit_count("fingerprint").alias("ones"),
    )
    n_parts = ceil(F.max("count") / tile_size).alias("n_parts")
    buckets = materialize(
        bucketed.groupBy("lane", "ones").count().groupBy("lane").agg(n_parts)
    )
    part_id = pmod(xxhash64("fingerprint"), col("n_parts")).alias("part")
    tiles = materialize(
        lookup(bucketed, buckets, ["lane"])
        .groupBy("lane", "ones", part_id, "n_parts")
        .agg(collect_list("fingerprint").alias("tile"))
    )
    probe_tiles = (
        tiles.toDF("lane", "own_ones", "own_part", "n_parts", "visitor")
        .withColumn("ones", explode(sequence("own_ones", col("own_ones") + radius)))
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .filter("ones > own_ones OR part >= own_part")
    )
    # Tiles are small but CPU-heavy, so set the partition count explicitly rather than by data size.
    join_keys = ["lane", "ones", "part"]
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    pairs = probe_tiles.repartition(n_partitions, *join_keys).join(
        tiles.repartition(n_partitions, *join_keys), join_keys
    )
    compare = partial(_compare_tiles, radius=radius)
    return pairs.select("visitor", "tile").mapInArrow(compare, "i long, j long")


def lane_masks(
    n_fingerprints: int, radius: int, bucket_size: int = LANE_SIZE
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Blocks are added as long as that reduces comparisons. Small inputs get a single zero mask.
    """
    n_bits = (n_fingerprints // bucket_size).bit_length()
    best_masks = [0]
    for n_matching in count(1):
        n_blocks = radius + n_matching
        blocks = [range(start, 64, n_blocks) for start in range(n_blocks)]
        block_combos = combinations(blocks, n_matching)
        masks = [
            sum(1 << bit for bit in islice(chain(*combo), n_bits))
            for combo in block_combos
        ]
        if len(masks) > _MOST_LANES_JOINED or _collision_probability(
            masks
        ) >= _collision_probability(best_masks):
            return best_masks
        best_masks = masks


def _collision_probability(masks: list[int]) -> float:
    """Return the expected number of buckets shared by two random fingerprints."""
    return sum(0.5 ** mask.bit_count() for mask in masks)


def _bucket_keys(masks: list[int]) -> Column:
    """Return one bucket key per mask. Key collisions only merge buckets, so no edges are lost."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    masked_bits = (col("fingerprint").bitwiseAND(mask) for mask in signed_masks)
    return array(
        *(xxhash64(lit(mask_id), bits) for mask_id, bits in enumerate(masked_bits))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["visitor"], batch["tile"])
        forests = [
            _build_spanning_forest(a.values.to_numpy(), b.values.to_numpy(), radius)
            for a, b in pairs
        ]
        yield pa.record_batch(list(np.hstack(forests)), names=["i", "j"])


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a two-row edge array: fingerprints matched across the tiles, and the root of each."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    batch_size = max(_COMPARISONS_AT_ONCE // len(right), 1)
    for start in range(0, len(left), batch_size):
        distances = np.bitwise_count(
            (left[start : start + batch_size, None] ^ right).view(np.uint64)
        )
        matches = np.flatnonzero((distances <= radius) & (distances > 0))
        rows, columns = np.divmod(matches, len(right))
        roots = _union_trees(roots, start + rows, len(left) + columns)
    edges = np.stack([nodes, nodes[roots]])
    return np.unique(edges[:, edges[0] != edges[1]], axis=1)


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair in ``a`` and ``b``, with full path compression."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
