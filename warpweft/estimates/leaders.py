"""Inner products between the sparse rows in a bucket and its leaders (top-ranked rows)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from warpweft.plans.lineage import MaterializedFrame, materialize
from warpweft.plans.ordering import top_n_per_group
from warpweft.plans.sizes import partitions_for_entries
from warpweft.plans.skew import lookup
from warpweft.sources.tables import ENTRY_SCHEMA

# Target batch size in cells. Larger buckets are split into salted pieces.
_CELLS_PER_BATCH = 2**17

# Prune each row's candidates to the top k after this many leaders to bound memory per batch.
_LEADERS_AT_ONCE = 64


def top_k_leader_products(
    members: DataFrame, leader_ranks: range, count: int
) -> DataFrame:
    """Return each member's top ``count`` positive inner products with leaders as ``(i, j, v)``.

    Members are rows ``(i, js, vs)``, ranked from 1 within each ``bucket`` by descending
    ``strength``. Each is scored against the members at ``leader_ranks``. Spark co-locates each
    bucket, and only the top-scoring pairs are emitted as rows. Large buckets are salted, with
    their leaders replicated to every piece.
    """
    bucket_sizes = members.groupBy("bucket").agg(F.sum(size("js")).alias("cells"))
    with MaterializedFrame(bucket_sizes, n_cells=F.sum("cells")) as buckets:
        n_cells = buckets["n_cells"] or 0
        n_pieces = ceil(col("cells") / _CELLS_PER_BATCH).alias("pieces")
        large_buckets = materialize(
            buckets.frame.select("bucket", n_pieces).filter("pieces > 1")
        )
    salt = pmod(xxhash64("i"), coalesce("pieces", lit(1)))
    salted = lookup(members, large_buckets, ["bucket"], "left").withColumn(
        "piece", salt
    )
    leaders = top_n_per_group(
        salted.filter("pieces > 1"),
        ["bucket"],
        [desc("strength"), "i"],
        leader_ranks[-1],
    )
    replicas = leaders.withColumn("piece", expr("explode(sequence(0, pieces - 1))"))
    batch_id = pmod(xxhash64("bucket", "piece"), lit(n_cells // _CELLS_PER_BATCH + 1))

    def score_batch(rows: pa.Table) -> pa.Table:
        return _top_k_in_batch(rows, leader_ranks, count)

    is_copy = (col("piece") != salt).alias("is_copy")
    return (
        salted.unionByName(replicas.filter(is_copy).drop("place"))
        .select(
            batch_id.alias("batch"),
            "bucket",
            "piece",
            is_copy,
            "strength",
            "i",
            "js",
            "vs",
        )
        .repartition(partitions_for_entries(members.sparkSession, n_cells), "batch")
        .groupBy("batch")
        .applyInArrow(score_batch, ENTRY_SCHEMA)
    )


def _top_k_in_batch(rows: pa.Table, leader_ranks: range, count: int) -> pa.Table:
    """Score each row against its piece's leaders, rank by rank, and keep the top ``count``."""
    sort_keys = [(name, "ascending") for name in ("bucket", "piece", "i")]
    rows = rows.sort_by([*sort_keys[:2], ("strength", "descending"), sort_keys[2]])
    bucket, piece, i = (rows[name].to_numpy() for name, _ in sort_keys)
    js, vs = (pc.list_flatten(rows[name]).to_numpy() for name in ("js", "vs"))
    lengths = pc.list_value_length(rows["js"]).to_numpy()
    row_offsets = np.cumsum(lengths) - lengths
    is_group_start = np.r_[
        True, (bucket[1:] != bucket[:-1]) | (piece[1:] != piece[:-1])
    ]
    group = np.cumsum(is_group_start) - 1
    group_start = np.flatnonzero(is_group_start)[group]
    row_rank = np.arange(len(i)) - group_start + 1
    cell_rank = np.repeat(row_rank, lengths)
    # Map each distinct (piece, column) pair to one slot in a dense buffer.
    column = np.unique(js, return_inverse=True)[1]
    slots, cell_slot = np.unique(
        np.repeat(group, lengths) * len(js) + column, return_inverse=True
    )

    def dot_with_leader(rank: int) -> np.ndarray:
        leader_values = np.zeros(len(slots))
        leader_cells = np.flatnonzero(cell_rank == rank)
        leader_values[cell_slot[leader_cells]] = vs[leader_cells]
        return np.add.reduceat(vs * leader_values[cell_slot], row_offsets) * (
            row_rank != rank
        )

    scores, neighbours = np.zeros((len(i), 0)), np.zeros((len(i), 0), dtype=np.int64)
    stop = min(leader_ranks.stop, row_rank.max() + 1)
    for start in range(leader_ranks.start, stop, _LEADERS_AT_ONCE):
        ranks = np.arange(start, min(start + _LEADERS_AT_ONCE, stop))
        scores = np.hstack(
            [scores, np.array([dot_with_leader(rank) for rank in ranks]).T]
        )
        neighbours = np.hstack([neighbours, group_start[:, None] + ranks - 1])
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        scores, neighbours = (
            np.take_along_axis(x, top_k, axis=1) for x in (scores, neighbours)
        )
    mask = (scores > 0) & ~rows["is_copy"].to_numpy()[:, None]
    return pa.table(
        {"i": i[np.nonzero(mask)[0]], "j": i[neighbours[mask]], "v": scores[mask]}
    )
