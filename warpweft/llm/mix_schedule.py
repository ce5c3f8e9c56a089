"""Assignment of source blocks to the slots of each output shard in a data mixture.

The schedule is deterministic given the source sizes and a seed. Each task can compute its own
shards independently, and a retried task produces the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from warpweft.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)
from warpweft.plans.sizes import get_shuffle_partitions

SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, block_words long"
)

_FEISTEL_ROUNDS = 6


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources. If every source with a nonzero weight is
    capped, the targets can sum to less than ``total``.
    """
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    # Sorting by size-to-weight ratio puts all sources that reach their cap first.
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        target = min(
            remaining * active_weights[i] / remaining_weight, max_epochs * sizes[i]
        )
        targets[i] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - active_weights[i]
    return targets


@dataclass(frozen=True)
class Schedule:
    """A plan to sample exactly ``quotas`` words from sources of ``sizes`` words, a block per slot.

    Each source is read in epochs. An epoch visits the full blocks in a new pseudorandom order and
    ends with the partial block. The last block of a source is truncated to meet the quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def slots(self, spark: SparkSession) -> DataFrame:
        """Generate one row per slot, distributing groups of shards across tasks."""
        n_groups = -(
            -int(self._draws().sum()) // (self._group_shards() * self.shard_blocks)
        )
        n_partitions = max(min(n_groups, get_shuffle_partitions(spark)), 1)
        return spark.range(n_groups, numPartitions=n_partitions).mapInArrow(
            self._fill, SLOT_SCHEMA
        )

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def _draws(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def _group_shards(self) -> int:
        """Return the number of shards per group.

        Allocating first by group and then by shard means no task replays all earlier shards.
        """
        return math.isqrt(int(self._draws().sum()) // self.shard_blocks) + 1

    def _fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards_per_group = self._group_shards()
        for group in (group for batch in batches for group in batch["id"].tolist()):
            shared_rng = np.random.default_rng([self.seed, 0])
            groups = allocate_quotas(
                self._draws(), shards_per_group * self.shard_blocks, shared_rng
            )
            group_offsets, group_counts = next(islice(groups, group, None))
            group_rng = np.random.default_rng([self.seed, group + 1])
            shards = enumerate(
                allocate_quotas(group_counts, self.shard_blocks, group_rng),
                group * shards_per_group,
            )
            for shard, (shard_offsets, counts) in shards:
                slots = group_rng.permutation(counts.sum())
                yield self._shard(shard, slots, group_offsets + shard_offsets, counts)

    def _shard(
        self, shard: int, slots: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        source_ids = offsets_to_segment_ids(sizes_to_offsets(counts))
        sizes = self.sizes[source_ids]
        epochs, positions = np.divmod(
            concat_ranges(offsets, counts), self._blocks(sizes)
        )
        keys = mix64((source_ids << 32 | epochs).astype(np.uint64)) ^ np.uint64(
            self.seed
        )
        n_full = sizes // self.block_words
        blocks = positions.copy()
        is_full = positions < n_full
        blocks[is_full] = permute(positions[is_full], n_full[is_full], keys[is_full])
        epoch_words = np.minimum(self.quotas[source_ids] - epochs * sizes, sizes)
        return pa.record_batch(
            {
                "shard": np.full(len(slots), shard),
                "slot": slots,
                "source_no": source_ids,
                "epoch": epochs,
                "block": blocks,
                "block_words": np.minimum(
                    epoch_words - positions * self.block_words, self.block_words
                ),
            }
        )


def allocate_quotas(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``quotas`` into batches, yielding each batch's per-source offsets and counts.

    Counts are multinomial in proportion to the remaining quotas, so later batches correct for
    sampling error in earlier ones. Draws beyond a source's quota are resampled from the others.
    """
    remaining = quotas
    while remaining.any():
        offsets = quotas - remaining
        n_needed = min(batch_size, remaining.sum())
        while n_needed:
            sampled = np.minimum(
                rng.multinomial(n_needed, remaining / remaining.sum()), remaining
            )
            remaining = remaining - sampled
            n_needed = n_needed - sampled.sum()
        yield offsets, quotas - remaining - offsets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the range up to the next power of four and is reapplied to any
    out-of-range result (cycle walking). The full permutation is never materialised.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + 1)
            high, low = low, high ^ (mix64(low + key) & mask)
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
