"""Approximate maximum inner product search over a dense block, avoiding an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, arrow_udf, broadcast, col, desc, lit

from warpweft.estimates.recall import RecallEvaluator, sample_rows
from warpweft.functions.vectors import to_matrix
from warpweft.plans.lineage import NotConvergedError, MaterializedFrame
from warpweft.plans.ordering import top_n_per_group
from warpweft.plans.sizes import partitions_for_frame, repartition_across_cores
from warpweft.sources.tables import ENTRY_SCHEMA

# Sample sizes for exact search: one to build the global candidate pool, one to evaluate recall.
_SCOUT_ROWS, _AUDIT_ROWS = 2048, 256
_CHUNK_ROWS = 1024
_HYPERPLANES = 62


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


def top_inner_products(
    block: DataFrame,
    width: int,
    count: int,
    recall: float = 0.9,
    max_passes: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return each row ``i``'s approximate top ``count`` neighbours ``j``, with ``dot`` and ``place``.

    A row's top neighbours are either high-norm vectors, which many rows share, or vectors with a
    similar direction. The former are found by exact search on a small sample. The latter use
    locality-sensitive hashing (LSH): rows are sorted by a random-hyperplane hash and compared
    within fixed-size chunks. Passes repeat with new hyperplanes until the target ``recall`` is
    reached against the exact neighbours of a holdout sample.
    """
    n_rows = block.count()
    n_probes, n_holdout = (
        min(limit, n_rows // 4 + 1) for limit in (_SCOUT_ROWS, _AUDIT_ROWS)
    )
    sample = _collect_vectors(
        sample_rows(block, n_rows, n_probes + n_holdout, seed), width
    )
    with MaterializedFrame(
        _find_exact_neighbours(sample, block, width, count)
    ) as exact:
        is_holdout = array_contains(lit(sample.ids[n_probes:]), col("i"))
        evaluator = RecallEvaluator(exact.frame.filter(is_holdout))
        candidate_ids = broadcast(exact.frame.filter(~is_holdout).selectExpr("j AS i"))
        global_candidates = _collect_vectors(
            block.join(candidate_ids, "i", "left_semi"), width
        )

    n_partitions = max(
        1, min(partitions_for_frame(block), math.ceil(n_rows / _CHUNK_ROWS))
    )
    top_k = MaterializedFrame()
    for pass_index in range(max_passes):
        planes = np.random.default_rng([seed, pass_index]).standard_normal(
            (width, _HYPERPLANES)
        )
        hashed = block.withColumn("code", _hyperplane_hash(planes))
        sorted_by_hash = hashed.repartitionByRange(
            n_partitions, "code", "i"
        ).sortWithinPartitions("code", "i")
        neighbours = _find_chunk_neighbours(
            sorted_by_hash, global_candidates, width, count
        )
        if pass_index:
            combined = neighbours.unionByName(top_k.frame.drop("place"))
            neighbours = combined.groupBy("i", "j").agg(F.max("v").alias("v"))
        top_k.replace(top_n_per_group(neighbours, ["i"], [desc("v"), "j"], count))
        if evaluator.recall(top_k.frame) >= recall:
            return top_k.frame.selectExpr("i", "place", "j", "v AS dot")
    raise NotConvergedError(f"{max_passes} passes did not reach a recall of {recall}")


def _find_exact_neighbours(
    queries: _VectorBatch, block: DataFrame, width: int, count: int
) -> DataFrame:
    """Find the exact top neighbours of a small set of query vectors in one scan of the block."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A candidate need not be emitted if an earlier chunk had ``count`` higher scores.
        thresholds = np.full((len(queries.ids), 1), -np.inf)
        for chunk in _iter_chunks(batches, width):
            neighbour_ids, dots = _top_k_neighbours(queries, chunk, count)
            yield _to_record_batch(
                queries.ids, neighbour_ids, np.where(dots >= thresholds, dots, -np.inf)
            )
            thresholds = np.maximum(thresholds, dots[:, -1:])

    neighbours = repartition_across_cores(block).mapInArrow(
        search_partition, ENTRY_SCHEMA
    )
    return top_n_per_group(neighbours, ["i"], [desc("v"), "j"], count)


def _find_chunk_neighbours(
    block: DataFrame, global_candidates: _VectorBatch, width: int, count: int
) -> DataFrame:
    """Find each row's top neighbours among its own chunk and the global candidates."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, width):
            candidates = _VectorBatch(
                *map(np.concatenate, zip(chunk, global_candidates))
            )
            yield _to_record_batch(
                chunk.ids, *_top_k_neighbours(chunk, candidates, count)
            )

    return block.mapInArrow(search_partition, ENTRY_SCHEMA)


def _top_k_neighbours(
    queries: _VectorBatch, candidates: _VectorBatch, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return neighbour ids and inner products in descending score order.

    Ties are broken by lowest id. Scores are padded with -inf if there are too few candidates.
    """
    ids, first_indices = np.unique(candidates.ids, return_index=True)
    scores = queries.vectors @ candidates.vectors[first_indices].T
    scores[queries.ids[:, None] == ids] = -np.inf
    row_indices = np.arange(len(queries.ids))
    neighbour_ids, dots = [], []
    for _ in range(count):
        best_indices = scores.argmax(axis=1)
        neighbour_ids.append(ids[best_indices])
        dots.append(scores[row_indices, best_indices])
        scores[row_indices, best_indices] = -np.inf
    return np.column_stack(neighbour_ids), np.column_stack(dots)


def _hyperplane_hash(planes: np.ndarray) -> Column:
    """Hash ``vec`` to one sign bit per hyperplane; close hashes indicate similar directions."""

    @arrow_udf("long")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        sign_bits = to_matrix(vectors, len(planes)) @ planes > 0
        return pa.array(sign_bits @ (1 << np.arange(planes.shape[1], dtype=np.int64)))

    return hash_vectors("vec")


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[_VectorBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            yield _VectorBatch(chunk["i"].to_numpy(), to_matrix(chunk["vec"], width))


def _collect_vectors(small_df: DataFrame, width: int) -> _VectorBatch:
    table = small_df.toArrow()
    return _VectorBatch(
        table["i"].to_numpy(), to_matrix(table["vec"].combine_chunks(), width)
    )


def _to_record_batch(
    ids: np.ndarray, neighbour_ids: np.ndarray, dots: np.ndarray
) -> pa.RecordBatch:
    row_indices, ranks = np.nonzero(dots > -np.inf)
    return pa.record_batch(
        {
            "i": ids[row_indices],
            "j": neighbour_ids[row_indices, ranks],
            "v": dots[row_indices, ranks],
        }
    )
