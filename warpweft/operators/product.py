"""Sparse matrix multiplication, ``C[i, j] = sum_k M[i, k] * N[k, j]``, and its stages.

An output cell exists if and only if some ``k`` has an entry on both sides. Arithmetic is IEEE
double: zero sums are kept, and NaN and infinities propagate. An explicit zero produces a term, but
a missing entry does not. Indices are opaque labels, so shapes are never validated. Operands must
not contain nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from warpweft.functions.runs import Columns, sum_by
from warpweft.operators.alignment import LEFT_TAG, tag_operands
from warpweft.operators.entries import transpose
from warpweft.plans.bands import BAND, apply_in_bands, assign_band
from warpweft.plans.lineage import materialize
from warpweft.plans.ordering import sort_for_write
from warpweft.plans.pairing import (
    Tiling,
    should_broadcast_right,
    join_for_grouping,
    balanced_join,
    partitions_for_groups,
    partitions_for_join,
)
from warpweft.plans.sizes import is_broadcastable
from warpweft.plans.skew import HotKeys
from warpweft.sources.tables import ENTRY_SCHEMA

# Values below this magnitude can be summed without risk of overflow. Larger values are scaled
# down by a power of two before summing, which loses no precision.
_SAFE_TO_ADD, _HUGE_UNIT = 1e100, 2.0**200

# A join key with at least this many entries on both sides produces far more terms than entries.
_LONG_SIDE_THRESHOLD = 256


def key_by_column(left: DataFrame) -> DataFrame:
    """Project left entries to ``(k, i, mv)``, followed by any extra columns."""
    return left.select(
        col("j").alias("k"), "i", col("v").alias("mv"), *_extra_columns(left)
    )


def key_by_row(right: DataFrame) -> DataFrame:
    """Project right entries to ``(k, j, nv)``, followed by any extra columns."""
    return right.select(
        col("i").alias("k"), "j", col("v").alias("nv"), *_extra_columns(right)
    )


def product_term() -> Column:
    """Return the term that a joined pair of entries contributes to its output cell."""
    return col("mv") * col("nv")


def join_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join entries on the shared index, returning ``(k, i, mv, j, nv)``."""
    pairs = balanced_join(key_by_column(left), key_by_row(right), ["k"])
    return pairs.select("k", "i", "mv", "j", "nv")


def join_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like :func:`join_entries` for a left operand of cells, partitioned for grouping by row."""
    return balanced_join(key_by_column(left), key_by_row(right), ["k"], together=["i"])


def join_cells_by_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like :func:`join_cells`, for direct aggregation by cell with at most one shuffle."""
    pairs, _ = join_for_grouping(key_by_column(left), key_by_row(right), ["k"], ["i"])
    return pairs


def product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unaggregated terms ``(i, j, v)``, one per joined pair of entries."""
    return join_entries(left, right).select("i", "j", product_term().alias("v"))


def multiply(left: DataFrame, right: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Multiply two matrices of entries.

    With ``by``, each DataFrame holds a batch of matrices keyed by those columns, and matrices
    with matching keys are multiplied.
    """
    return multiply_with_term_counts(left, right, by).drop("n_terms")


def multiply_with_term_counts(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`multiply`, but also return each cell's term count in ``n_terms``.

    Duplicates are merged on a broadcastable side, where it is cheap. With two large operands this
    costs an extra shuffle, so it is done only if some join key has many entries on both sides.
    """
    join_keys, cell_keys = [*by, "k"], [*by, "i", "j"]
    left = left.select(*cell_keys, "v")
    right = right.select(*cell_keys, "v")
    if is_broadcastable(left) and not is_broadcastable(right):
        transposed_product = multiply_with_term_counts(
            transpose(right), transpose(left), by
        )
        return transpose(transposed_product).select(*cell_keys, "v", "n_terms")

    keyed_left = key_by_column(left)
    if not is_broadcastable(right):
        tiling = Tiling.of(keyed_left, key_by_row(right), join_keys)
        if not tiling.has_key_with(rows_per_side=_LONG_SIDE_THRESHOLD):
            operands = (keyed_left, key_by_row(right))
            row_keys = [*by, "i"]
            if n_partitions := partitions_for_groups(*operands, join_keys, row_keys):
                pairs = tiling.join_in_groups(*operands, row_keys, n_partitions)
            else:
                pairs = tiling.join(*operands)
            return pairs.groupBy(*cell_keys).agg(
                F.sum(product_term()).alias("v"), count("*").alias("n_terms")
            )
    # Duplicates can make a matrix row arbitrarily large, so co-locate rows only for a small left side.
    colocation_keys = [*by, "i"] if is_broadcastable(left) else ()
    pairs = balanced_join(
        keyed_left,
        key_by_row(merge_duplicates(right, cell_keys)),
        join_keys,
        colocation_keys,
    )
    return pairs.groupBy(*cell_keys).agg(
        F.sum(merged_term("mv", "nv")).alias("v"), F.sum("repeats").alias("n_terms")
    )


def multiply_sorted(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like :func:`multiply` for materialized operands, globally sorted by row and column.

    A global sort samples its input first, which recomputes everything since the last shuffle. For
    small operands that would rerun the join, so the left side is range-partitioned before it.
    """
    keyed_left = key_by_column(left)
    merged_right = key_by_row(merge_duplicates(right, ["i", "j"]))
    if not (
        is_broadcastable(keyed_left)
        and should_broadcast_right(keyed_left, merged_right)
    ):
        return sort_for_write(multiply(left, right), ["i", "j"])
    partitioned_left = keyed_left.repartitionByRange(
        partitions_for_join(keyed_left, merged_right, ["k"]), "i"
    )
    grouped = partitioned_left.join(broadcast(merged_right), "k").groupBy("i", "j")
    return grouped.agg(F.sum(merged_term("mv", "nv")).alias("v")).sortWithinPartitions(
        "i", "j"
    )


def multiply_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices of cells, which have no duplicate coordinates to merge."""
    if not has_standard_entry_types(left, right):
        return _sum_terms(join_cells_by_row(left, right))
    if n_bands := choose_band_count(left, right):
        return multiply_in_bands(left, right, n_bands)
    return _sum_terms(join_cells(left, right))


def has_standard_entry_types(*matrices: DataFrame) -> bool:
    """Return whether all indices are 64-bit integers and all values are doubles."""
    expected_dtypes = {("i", "bigint"), ("j", "bigint"), ("v", "double")}
    return all(expected_dtypes.issubset(matrix.dtypes) for matrix in matrices)


def choose_band_count(left: DataFrame, right: DataFrame) -> int | None:
    """Return the band count for :func:`multiply_in_bands`.

    Returns None if the types are non-standard, an operand is small, or a matrix row is too large.
    """
    operands = key_by_column(left), key_by_row(right)
    if (
        not has_standard_entry_types(left, right)
        or should_broadcast_right(*operands)
        or is_broadcastable(operands[0])
    ):
        return None
    return partitions_for_groups(*operands, ["k"], ["i"])


def multiply_in_bands(
    left: DataFrame,
    right: DataFrame,
    n_bands: int,
    postprocess: Callable[[Columns], Columns] | None = None,
    schema: str = ENTRY_SCHEMA,
) -> DataFrame:
    """Multiply large matrices of cells, aggregating each row in the task that owns its band.

    ``postprocess`` receives the cells of complete rows, sorted by row and column, and must return
    columns matching ``schema``. ``left`` may supply its own band assignment in a ``BAND`` column.
    """

    def aggregate_pairs(pairs: Columns) -> Iterator[Columns]:
        pairs["v"] = pairs.pop("mv") * pairs.pop("nv")
        cells = sum_by(pairs, ["i", "j"], ["v"])
        yield postprocess(cells) if postprocess else cells

    operands = key_by_column(left), key_by_row(right)
    band = BAND if BAND in left.columns else assign_band(n_bands, "i")
    pairs = Tiling.of(*operands, ["k"]).join_to_feed(*operands, n_bands)
    return apply_in_bands(
        aggregate_pairs, schema, n_bands, pairs.select("i", "mv", "j", "nv", band)
    )


def multiply_with_hot_rows(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return the product of two matrices of cells and its hot row keys, for row-wise operations.

    No output row has more cells than the right operand, so a small right operand rules out skew.
    If each row was aggregated in one task, it is consumed there without materializing the product.
    """
    pairs, is_partitioned_by_row = join_for_grouping(
        key_by_column(left), key_by_row(right), ["k"], ["i"]
    )
    product = _sum_terms(pairs)
    if is_partitioned_by_row or is_broadcastable(right):
        return product, HotKeys(["i"])
    product = materialize(product)
    return product, HotKeys.of(product, ["i"])


def merge_duplicates(entries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge entries with the same coordinate into one row, with their count in ``repeats``.

    Without this, duplicates on both sides produce a quadratic number of terms. A sum alone is not
    enough: ``(1 - 0.5) * inf`` is infinite while ``inf - 0.5 * inf`` is NaN, and large values could
    overflow before a small factor is applied. Multiply the result using :func:`merged_term`.
    """
    is_safe = f"abs(v) < {_SAFE_TO_ADD}D"
    return entries.groupBy(*key_cols).agg(
        expr(f"sum(if({is_safe}, v, 0)) AS v"),
        expr(f"sum(if({is_safe}, 0, v / {_HUGE_UNIT}D)) AS huge"),
        expr("min(v) AS lowest"),
        expr("max(v) AS highest"),
        expr("bool_or(v = 0) AS has_zero"),
        expr("count(*) AS repeats"),
    )


def merged_term(value_col: str, merged_col: str) -> Column:
    """Return the sum of all terms between an entry's value and a :func:`merge_duplicates` row.

    If the terms for the minimum and maximum values are finite, all terms are. Otherwise, those
    two and any explicit zero determine the sum, matching the result without merging.
    """
    return expr(
        f"""if(
        greatest(abs({value_col} * lowest), abs({value_col} * highest)) < double('Infinity'),
        {value_col} * {merged_col} + {value_col} * huge * {_HUGE_UNIT}D,
        {value_col} * lowest + {value_col} * highest + if(has_zero, {value_col} * 0, 0))"""
    )


def count_by_shared_index(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each operand's entries per shared index ``k``, as ``n_left`` and ``n_right``."""
    is_left = col("tag") == LEFT_TAG
    grouped = tag_operands(left, right).groupBy("k")
    return grouped.agg(
        count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
    )


def count_terms(left: DataFrame, right: DataFrame) -> float:
    """Count the terms in a product, as a measure of its cost, without running the join."""
    total = expr("sum(double(n_left) * n_right)")
    return count_by_shared_index(left, right).agg(total).first()[0] or 0.0


def _sum_terms(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("i", "j").agg(F.sum(product_term()).alias("v"))


def _extra_columns(entries: DataFrame) -> list[str]:
    return [name for name in entries.columns if name not in ("i", "j", "v")]
