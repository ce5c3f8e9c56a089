"""Column similarity and co-occurrence, computed from the Gram matrix."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from warpweft.functions.numbers import to_fixed_point
from warpweft.functions.runs import Columns, Runs, sort_by, sum_by, take
from warpweft.functions.vectors import dot, build_vector
from warpweft.operators.entries import add_transposed_entries, rescale, transpose
from warpweft.operators.gram import column_pairs, sparse_gram
from warpweft.operators.product import multiply_cells
from warpweft.plans.bands import apply_in_bands, assign_band
from warpweft.plans.lineage import materialize, store_if_large, union_all
from warpweft.plans.ordering import top_n_per_group
from warpweft.plans.pairing import balanced_join
from warpweft.plans.sizes import entries_per_task, partitions_for_entries
from warpweft.plans.skew import HotKeys, lookup, lookup_both_indices, with_totals

# A dominant row yields up to this many candidate columns for each of this many top values.
_CANDIDATE_WIDTH = 12
_MIN_INDEX = -(2**63)

# Maximum number of rows exempt from the full self-join. All others are joined in balanced tiles.
_MAX_LONG_ROWS = 32

# Columns are salted so that each part uses at most this fraction of a task's capacity.
_TASK_LOAD_FRACTION = 0.5


def cosine_neighbours(cells: DataFrame, count: int) -> DataFrame:
    """Return the exact top ``count`` neighbours of each column ``j`` by positive cosine similarity.

    A row that would generate more pairs than all shorter rows combined is excluded from the
    self-join, as is every longer row.
    """
    cells_with_totals = materialize(
        _with_column_totals(store_if_large(cells.filter("v <> 0")))
    )
    dominant_rows, n_pairs = _find_dominant_rows(cells_with_totals)
    if dominant_rows:
        top_k = _top_k_with_dominant_rows(
            cells_with_totals, dominant_rows, n_pairs, count
        )
    else:
        top_k = _top_k_cosines(
            _local_top_k_cosines(
                cells_with_totals.withColumn("apart", lit(False)), n_pairs, count
            ),
            count,
        )
    return top_k.selectExpr("i AS j", "place", "j AS neighbour", "v AS cosine")


def cooccurrence(entries: DataFrame) -> DataFrame:
    """Return column pairs that co-occur in at least two rows, with their count and Jaccard index.

    A long row only pairs columns that also appear in a longer row. Any other pair needs a shorter
    row to reach the threshold and is generated there. Each column carries a bitmask of the long
    rows that contain it, which is used to count the long rows a pair shares.
    """
    pattern = materialize(entries.select("i", "j").distinct())
    long_rows = [row.i for row in _find_longest_rows(pattern)]
    rank = array_position(lit(long_rows).cast("array<long>"), col("i")).cast("int")
    bit = shiftright(call_function("shiftleft", lit(1).cast("long"), rank), 1)
    with_bitmask = with_totals(pattern.withColumn("bit", bit), ["j"], v=bit_or("bit"))
    join_cells = materialize(
        with_bitmask.filter("bit = 0 OR (v & (bit - 1)) <> 0").drop("bit")
    )
    n_shared_long_rows = expr("bit_count(max(mv & nv))")
    pairs = (
        column_pairs(join_cells, join_cells)
        .filter("i < j")
        .groupBy("i", "j")
        .agg((count_if(~col("k").isin(long_rows)) + n_shared_long_rows).alias("n_both"))
        .filter("n_both >= 2")
    )
    column_counts = pattern.groupBy(col("j").alias("i")).agg(F.count("*").alias("n"))
    return lookup_both_indices(materialize(pairs), column_counts).selectExpr(
        "i AS j1", "j AS j2", "n_both", "n_both / (n_i + n_j - n_both) AS jaccard"
    )


def _with_column_totals(cells: DataFrame) -> DataFrame:
    """Rescale cells and add their column's ``squares`` and ``length`` in a single shuffle."""
    hot_columns = HotKeys.of(cells, ["j"])
    totals = {"squares": expr("sum(v * v)"), "length": F.count("*")}
    return union_all(
        hot_keys.with_totals(rescale(subset, "j", hot_keys), **totals)
        for subset, hot_keys in zip(
            hot_columns.split(cells), (HotKeys(["j"]), hot_columns)
        )
        if subset is not None
    )


def _find_longest_rows(cells: DataFrame) -> list[Row]:
    """Return the longest rows ``i`` with their number of cell ``pairs`` and the overall ``total``."""
    pair_counts = cells.groupBy("i").agg(expr("pow(count(*), 2)").alias("pairs"))
    pair_counts = pair_counts.withColumn(
        "total", pair_counts.agg(F.sum("pairs")).scalar()
    )
    long_rows = pair_counts.filter(col("pairs") > _CANDIDATE_WIDTH**2)
    return long_rows.orderBy(desc("pairs"), "i").take(_MAX_LONG_ROWS)


def _find_dominant_rows(cells: DataFrame) -> tuple[list[int], float]:
    """Return the dominant row indices and the estimated pair count of the remaining rows.

    Dominant rows are the longest, down to the last with more pairs than all shorter rows combined.
    """
    longest_rows = _find_longest_rows(cells)
    running_totals = zip(longest_rows, accumulate(row.pairs for row in longest_rows))
    cutoffs = (
        n
        for n, (row, cum_pairs) in enumerate(running_totals, 1)
        if row.pairs > row.total - cum_pairs
    )
    dominant_rows = [row.i for row in longest_rows[: max(cutoffs, default=0)]]
    if longest_rows:
        return dominant_rows, longest_rows[0].total - sum(
            row.pairs for row in longest_rows[: len(dominant_rows)]
        )
    return dominant_rows, float(_CANDIDATE_WIDTH * cells.count())


def _local_top_k_cosines(cells: DataFrame, n_pairs: float, count: int) -> DataFrame:
    """Select each column's top ``count`` cosines per band, in the task that aggregates them.

    Cells must include their column's ``squares`` and ``length``. Pairs with both columns flagged
    ``apart`` are skipped. By Cauchy-Schwarz a column has at most ``sqrt(length * n_pairs)`` terms.
    """
    sum_terms = partial(sum_by, keys=["i", "j"], values=["v"])

    def select_top_k(terms: Columns) -> Iterator[Columns]:
        pairs = sum_terms(terms)
        pairs["v"] /= np.sqrt(pairs.pop("squares_i")) * np.sqrt(pairs.pop("squares_j"))
        pairs = take(pairs, pairs["v"] > 0)
        ranked = sort_by(pairs, pairs["i"], -np.floor(pairs["v"] * 1e9 + 0.5))
        yield take(ranked, Runs(ranked["i"]).places() <= count)

    spark = cells.sparkSession
    left = cells.selectExpr(
        "i AS k", "j AS i", "v", "squares AS squares_i", "length", "apart"
    )
    right = cells.selectExpr(
        "i AS k", "j", "v AS w", "squares AS squares_j", "apart AS apart_too"
    )
    pairs = balanced_join(left, right, ["k"], ["i"]).filter(
        "i <> j AND NOT (apart AND apart_too)"
    )
    n_bands = partitions_for_entries(spark, n_pairs)
    max_terms = sqrt(col("length") * max(n_pairs, 1.0))
    n_salts = ceil(max_terms / (_TASK_LOAD_FRACTION * entries_per_task(spark)))
    band = assign_band(n_bands, "i", pmod(xxhash64("j"), n_salts))
    terms = pairs.select("i", "squares_i", "j", "squares_j", expr("v * w AS v"), band)
    return apply_in_bands(
        select_top_k, "i long, j long, v double", n_bands, terms, combine=sum_terms
    )


def _cosines(inner_products: DataFrame, norms: DataFrame) -> DataFrame:
    return lookup_both_indices(inner_products, norms).selectExpr(
        "i", "j", "v / (norm_i * norm_j) AS v"
    )


def _top_k_cosines(cosines: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        cosines.filter("v > 0"), ["i"], [to_fixed_point(col("v")).desc(), "j"], count
    )


def _top_k_with_dominant_rows(
    cells_with_totals: DataFrame, dominant_rows: list[int], n_pairs: float, count: int
) -> DataFrame:
    """Return the top cosines, using a small candidate set for pairs sharing only dominant rows.

    If a column's top results include an upper bound on its pruned candidates, that column falls
    back to a full multiplication.
    """
    cells = cells_with_totals.select("i", "j", "v")
    norms = materialize(
        cells_with_totals.groupBy("j").agg(sqrt(F.max("squares"))).toDF("i", "norm")
    )
    is_dominant = col("i").isin(dominant_rows)
    width = len(dominant_rows)
    vector_expr = build_vector(
        f"sum(if(j = {row}, v, 0))" for row in dominant_rows
    ).alias("x")
    dominant_vectors = materialize(
        transpose(cells.filter(is_dominant)).groupBy("i").agg(vector_expr)
    )
    # Dominant rows contribute to a pair only if both columns have a cell in them.
    flags = dominant_vectors.selectExpr("i AS j", "true AS apart")
    remaining_cells = materialize(
        lookup(cells_with_totals.filter(~is_dominant), flags, ["j"], "left").fillna(
            False
        )
    )
    unaffected_cosines = _local_top_k_cosines(
        remaining_cells, n_pairs, count
    ).withColumn("is_bound", lit(False))
    affected_cells = remaining_cells.filter("apart").select(*cells.columns)
    partial_dots = materialize(sparse_gram(affected_cells).filter("i < j"))
    full_dot_expr = col("v") + coalesce(dot("x_i", "x_j", width), lit(0))
    full_dots = lookup_both_indices(partial_dots, dominant_vectors, "left").select(
        "i", "j", full_dot_expr.alias("v")
    )
    affected_cosines = add_transposed_entries(
        _cosines(materialize(full_dots), norms)
    ).withColumn("is_bound", lit(False))
    candidates = _generate_candidates(
        materialize(dominant_vectors.join(norms, "i")), width
    )
    new_candidates = candidates.join(
        affected_cosines, ["i", "j", "is_bound"], "left_anti"
    )
    provisional_top_k = materialize(
        _top_k_cosines(
            union_all([affected_cosines, new_candidates, unaffected_cosines]), count
        )
    )

    fallback_columns = provisional_top_k.filter("is_bound").select("i").distinct()
    fallback_cells = materialize(
        lookup(transpose(cells), fallback_columns, ["i"], "left_semi")
    )
    fallback_dots = materialize(multiply_cells(fallback_cells, cells).filter("i <> j"))
    confirmed_top_k = provisional_top_k.join(fallback_columns, "i", "left_anti").drop(
        "is_bound"
    )
    return confirmed_top_k.unionByName(
        _top_k_cosines(_cosines(fallback_dots, norms), count)
    )


def _generate_candidates(columns: DataFrame, width: int) -> DataFrame:
    """Generate candidate cosines from each column's dominant-row values ``x`` and its ``norm``.

    A row contributes the product of two normalized values, so within that row all columns of the
    same sign share the same top candidates: those of that sign with the largest normalized
    magnitude, with ties broken by lowest index. The first pruned candidates are flagged
    ``is_bound`` and increased by the maximum contribution of the column's other rows, giving an
    upper bound that no pruned candidate can outrank.
    """
    exploded = columns.select("*", posexplode("x").alias("row", "cell")).filter(
        "cell <> 0"
    )
    normalized = exploded.selectExpr(
        "*", "cell / norm AS share", "cell > 0 AS is_positive"
    )
    join_keys = ["row", "is_positive"]
    magnitude_window = Window.partitionBy(*join_keys).orderBy(F.abs("share").desc())
    top_per_value = top_n_per_group(
        normalized, ["row", "share"], ["i"], _CANDIDATE_WIDTH + 1
    )
    ranked = top_per_value.withColumn("level", dense_rank().over(magnitude_window))
    top_columns = ranked.filter(col("level") <= _CANDIDATE_WIDTH + 1).select(
        *join_keys,
        when(col("level") > _CANDIDATE_WIDTH, _MIN_INDEX)
        .otherwise(col("i"))
        .alias("j"),
        struct("x", "norm", "share").alias("theirs"),
        (greatest("level", "place") > _CANDIDATE_WIDTH).alias("is_bound"),
    )
    pairs = normalized.join(broadcast(materialize(top_columns)), join_keys)
    cosine = dot("x", "theirs.x", width) / expr("norm * theirs.norm")
    candidates = pairs.filter("i <> j AND NOT is_bound").withColumn("v", cosine)

    bounds = pairs.filter("is_bound").withColumn("v", expr("share * theirs.share"))
    max_row_bounds = bounds.groupBy("i", "row").agg(F.max("v").alias("most"))
    other_row_bounds = max_row_bounds.selectExpr(
        "i", "row", "sum(most) OVER (PARTITION BY i) - most AS others"
    )
    bounds = bounds.join(other_row_bounds, ["i", "row"]).selectExpr(
        "i", "j", "v + others AS v", "is_bound"
    )
    return (
        candidates.select(*bounds.columns)
        .dropDuplicates(["i", "j"])
        .unionByName(bounds)
    )
