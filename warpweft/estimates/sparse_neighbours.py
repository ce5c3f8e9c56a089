"""Cosine similarity search over a sparse matrix whose hot columns are shared by most rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from warpweft.estimates.leaders import top_k_leader_products
from warpweft.estimates.recall import RecallEvaluator, sample_rows
from warpweft.operators.entries import rescale, sum_cells, transpose
from warpweft.operators.masked import multiply_at
from warpweft.operators.product import join_cells, product_term
from warpweft.plans.lineage import (
    MaterializedFrame,
    materialize,
    scratch_tables,
    store_if_large,
    union_all,
)
from warpweft.plans.ordering import top_n_per_group
from warpweft.plans.pairing import balanced_join
from warpweft.plans.sizes import is_broadcastable, literal_frame, partitions_for_entries
from warpweft.plans.skew import lookup, with_totals
from warpweft.sources.tables import ENTRY_SCHEMA

_AUDIT_ROWS = 128

# Short rows are replicated in full to each of their column buckets and multiplied locally. These
# cap the length of a short row and the total replicated size as a multiple of the matrix size.
_LONGEST_SHORT_ROW, _MOST_COPIES = 1024, 32

# Search depth multiplier for short rows, whose pairs are much cheaper to score than long rows'.
_SHORT_DEPTH = 4

# Minimum bucket strength for the first pass, as a fraction of the row's largest magnitude.
_STRONG = 0.6

# Minimum number of angular sectors per half-plane, and the target number of rows per sector.
_FEWEST_SECTORS, _ROWS_PER_SECTOR = 16, 1024

# A cosine below this may be floating-point error in an inner product that is really zero.
_LEAST_COSINE = 1e-12

_IN_COLUMN = "struct(xxhash64(j, v > 0) AS bucket, abs(v) AS strength)"


def find_similar_rows(
    cells: DataFrame, count: int, target_recall: float = 0.8, seed: int = 0
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours per row ``i`` with positive ``cosine``.

    Comparing all pairs in a hot column is quadratic, so each row is compared only with the leaders
    of its columns: the rows with the largest normalized weight there, which contribute most to the
    cosine. The number of leaders doubles until an exact search for a sample of rows confirms
    ``target_recall`` with confidence. Each doubling scores only the new pairs. For large matrices,
    the first pass covers only each row's high-strength buckets, and the rest are added if recall
    is too low. Search depth is unbounded, so the search eventually becomes exact.
    """
    spark = cells.sparkSession
    scaled = store_if_large(rescale(store_if_large(cells.filter("v <> 0")), "i"))
    with_stats = with_totals(scaled, ["i"], squares=expr("sum(v * v)"), n=F.count("*"))
    metrics = {
        "n_cells": F.count("*"),
        "n_rows": expr("sum(1 / n)"),
        "longest": F.max("n"),
    }
    empty_df = literal_frame(spark, [], ENTRY_SCHEMA)
    neighbours = MaterializedFrame(empty_df)
    with (
        MaterializedFrame(
            with_stats.selectExpr("i", "j", "v / sqrt(squares) AS v", "n"), **metrics
        ) as matrix,
        MaterializedFrame() as short_rows,
        MaterializedFrame(empty_df) as overlaps,
        MaterializedFrame(empty_df) as long_cosines,
    ):
        normalized, evaluator, n_cells = matrix.frame.drop("n"), None, matrix["n_cells"]
        max_length = _short_row_limit(matrix.frame, n_cells)
        short_rows.replace(
            _pack_short_rows(matrix.frame, max_length, round(matrix["n_rows"] or 1))
        )
        members = _assign_buckets(short_rows.frame)
        long_cells = matrix.frame.filter(col("n") > max_length)
        n_partitions = partitions_for_entries(spark, count * n_cells)
        ranks, prev_depth, use_all_buckets = (
            range(1, 2 * count + 3),
            0,
            is_broadcastable(normalized),
        )
        while n_cells:
            with scratch_tables():
                if matrix["longest"] > max_length:
                    long_terms = _long_row_overlaps(members, long_cells, ranks)
                    overlaps.replace(sum_cells(overlaps.frame.unionByName(long_terms)))
                    _score_top_candidates(
                        overlaps.frame, ranks[-1] // 2, normalized, long_cosines
                    )
                depth = _SHORT_DEPTH * ranks[-1]
                queries = (
                    members
                    if use_all_buckets
                    else members.filter(f"strength >= {_STRONG} * peak")
                )
                short_cosines = top_k_leader_products(
                    queries, range(prev_depth + 1, depth + 1), count
                )
                cosines = union_all(
                    [neighbours.frame, short_cosines, long_cosines.frame]
                )
                neighbours.replace(
                    _top_k_cosines(cosines.repartition(n_partitions, "i"), count)
                )
                evaluator = evaluator or RecallEvaluator(
                    _find_exact_neighbours(normalized, neighbours.frame, count, seed)
                )
            is_exact = use_all_buckets and ranks[-1] >= 2 * n_cells
            if is_exact or evaluator.assured_recall(neighbours.frame) >= target_recall:
                break
            prev_depth, use_all_buckets = depth if use_all_buckets else 0, True
            ranks = range(ranks.stop, 2 * ranks[-1] + 1)
    return neighbours.frame.selectExpr("i", "j AS neighbour", "v AS cosine")


def _find_exact_neighbours(
    normalized: DataFrame, candidates: DataFrame, count: int, seed: int
) -> DataFrame:
    """Find the exact neighbours of a sample of rows, using ``candidates`` for score thresholds.

    A row is pruned before multiplication if it cannot reach any threshold, even when paired with
    the best sampled row in every column.
    """
    with MaterializedFrame(
        normalized.select("i").distinct(), n=F.count("*")
    ) as row_ids:
        sample = materialize(
            sample_rows(row_ids.frame, row_ids["n"], _AUDIT_ROWS, seed)
        )
    threshold = when(F.count("*") == count, F.min("v") - _LEAST_COSINE).alias("floor")
    thresholds = candidates.join(broadcast(sample), "i").groupBy("i").agg(threshold)
    queries = normalized.join(broadcast(sample), "i").join(
        broadcast(thresholds), "i", "left"
    )
    queries = materialize(transpose(queries))
    gain = F.max(F.abs("v") / greatest("floor", lit(_LEAST_COSINE))).alias("gain")
    joined = lookup(normalized, queries.groupBy(col("i").alias("j")).agg(gain), ["j"])
    with_bounds = with_totals(
        materialize(joined), ["i"], reach=expr("sum(abs(v) * gain)")
    )
    cosines = (
        join_cells(
            materialize(with_bounds.filter("reach >= 1 - 1e-9").select("i", "j", "v")),
            queries,
        )
        .groupBy("i", "j", "floor")
        .agg(F.sum(product_term()).alias("v"))
    )
    return _top_k_cosines(
        transpose(cosines.filter("i <> j AND v >= coalesce(floor, 0)")), count
    )


def _short_row_limit(normalized: DataFrame, n_cells: int) -> int:
    """Return the largest power-of-two row length that fits the replication budget."""
    by_length = normalized.filter(col("n") <= _LONGEST_SHORT_ROW).groupBy(
        ceil(log2("n"))
    )
    replicated_cells = dict(sorted(by_length.agg(F.sum("n")).collect()))
    cumulative = zip(replicated_cells, accumulate(replicated_cells.values()))
    return max(
        (2**power for power, total in cumulative if total <= _MOST_COPIES * n_cells),
        default=0,
    )


def _pack_short_rows(normalized: DataFrame, max_length: int, n_rows: int) -> DataFrame:
    """Collect each short row into ``js`` and ``vs`` arrays, most frequent column first.

    The number of ``sectors`` in the plane of its first two columns scales with the expected row
    count there, so larger matrices do not need a deeper search to find the nearest directions.
    """
    frequencies = normalized.groupBy("j").agg(F.count("*").alias("frequency"))
    sorted_cells = sort_array(collect_list(struct("frequency", "j", "v")), asc=False)
    expected_rows = f"cells[0].frequency / {n_rows} * get(cells, 1).frequency"
    sectors = f"greatest({_FEWEST_SECTORS}, floor({expected_rows} / {_ROWS_PER_SECTOR})) AS sectors"
    return (
        lookup(normalized.filter(col("n") <= max_length), frequencies, ["j"])
        .groupBy("i")
        .agg(sorted_cells.alias("cells"), F.max(F.abs("v")).alias("peak"))
        .selectExpr("i", "cells.j AS js", "cells.v AS vs", "peak", sectors)
    )


def _assign_buckets(short_rows: DataFrame) -> DataFrame:
    """Explode short rows by ``bucket``, with the row's norm over its columns as ``strength``.

    There is one bucket per column and sign. Each row also gets a bucket keyed by its two most
    frequent columns and its angle in their plane, because the leaders of a single hot column have
    no weight elsewhere and are poor candidates for a row that spans two.
    """
    sector_bucket = """if(size(js) < 2, array(), array(struct(
        xxhash64(js[0], js[1], floor(atan2(vs[0], vs[1]) * sectors / pi())) AS bucket,
        hypot(vs[0], vs[1]) AS strength)))"""
    buckets = (
        f"inline(concat(zip_with(js, vs, (j, v) -> {_IN_COLUMN}), {sector_bucket}))"
    )
    return short_rows.selectExpr("i", "js", "vs", "peak", buckets)


def _long_row_overlaps(
    members: DataFrame, long_cells: DataFrame, ranks: range
) -> DataFrame:
    """Return product terms between rows and their column leaders at ``ranks`` if either is long."""
    long_rows = long_cells.selectExpr(
        "i", f"inline(array({_IN_COLUMN}))", "true AS is_long"
    )
    short_rows = members.selectExpr("i", "bucket", "strength", "false AS is_long")
    matched_short = lookup(
        short_rows, long_rows.select("bucket").distinct(), ["bucket"], "left_semi"
    )
    queries = materialize(long_rows.unionByName(matched_short))
    ranked = top_n_per_group(queries, ["bucket"], [desc("strength"), "i"], ranks[-1])
    leaders = materialize(
        ranked.filter(col("place") >= ranks[0]).selectExpr(
            "bucket", "i AS j", "strength AS lead", "is_long AS leads_long"
        )
    )
    pairs = balanced_join(queries, leaders, ["bucket"]).filter(
        "i <> j AND (is_long OR leads_long)"
    )
    return pairs.selectExpr("i", "j", "strength * lead AS v")


def _score_top_candidates(
    overlaps: DataFrame, count: int, normalized: DataFrame, cosines: MaterializedFrame
) -> None:
    """Append any missing ``cosines`` for each row's top ``count`` candidates by overlap."""
    candidates = top_n_per_group(overlaps, ["i"], [desc("v"), "j"], count)
    unscored = materialize(candidates.join(cosines.frame, ["i", "j"], "left_anti"))
    cosines.append(multiply_at(unscored, normalized, transpose(normalized)))


def _top_k_cosines(cosines: DataFrame, count: int) -> DataFrame:
    """Return each row's top ``count`` distinct neighbours with positive cosine.

    A pair found in several buckets has the same cosine in each, so duplicates share a dense rank.
    """
    rank = dense_rank().over(Window.partitionBy("i").orderBy(desc("v"), "j"))
    ranked = cosines.filter(col("v") > _LEAST_COSINE).withColumn("standing", rank)
    return ranked.filter(col("standing") <= count).select("i", "j", "v").distinct()
