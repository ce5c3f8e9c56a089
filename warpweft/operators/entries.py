"""Conversion of tables to matrices, and aggregation of raw entries into cells.

*Entries* may contain duplicate coordinates, whose values are summed. *Cells* have unique
coordinates. In both, an explicit zero is distinct from a missing coordinate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, raise_error

from warpweft.functions.numbers import is_finite
from warpweft.plans.skew import HotKeys, with_totals


def as_entries(
    table: DataFrame,
    i: Column | str,
    j: Column | str,
    v: Column | str,
    skip_nulls: bool = False,
) -> DataFrame:
    """Select and cast three columns of a table as matrix entries ``(i, j, v)``.

    Nulls raise an error because a sum would silently ignore them. Set ``skip_nulls`` to drop
    those rows instead.
    """
    column_types = {"i": "long", "j": "long", "v": "double"}
    renamed = table.select(i, j, v).toDF(*column_types)
    entries = renamed.select(
        *(col(name).cast(data_type) for name, data_type in column_types.items())
    )
    if skip_nulls:
        return drop_null_entries(entries)
    null_error = raise_error("a matrix entry has a null index or value")
    return entries.withColumns(
        {name: coalesce(name, null_error) for name in column_types}
    )


def is_complete(entries: DataFrame) -> Column:
    """Return a predicate matching matrix or vector entries with no nulls. NaN is not null."""
    return reduce(
        and_, (isnotnull(name) for name in ("i", "j", "v") if name in entries.columns)
    )


def drop_null_entries(entries: DataFrame) -> DataFrame:
    """Drop entries with a null index or value."""
    return entries.filter(is_complete(entries))


def filter_finite_entries(entries: DataFrame) -> DataFrame:
    """Drop entries that contain a null, NaN or infinity."""
    return drop_null_entries(entries).filter(is_finite("v"))


def sum_and_count_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum entries by coordinate, starting from +0.0, and count them in ``n_entries``."""
    return entries.groupBy(*by, "i", "j").agg(
        F.sum("v").alias("v"), count("*").alias("n_entries")
    )


def sum_cells(entries: DataFrame) -> DataFrame:
    """Sum entries by coordinate, starting from +0.0. Zero sums are kept and NaN propagates."""
    return sum_and_count_entries(entries).drop("n_entries")


def assemble(entries: DataFrame) -> DataFrame:
    """Sum the finite entries of a raw matrix into cells."""
    return sum_cells(filter_finite_entries(entries))


def assemble_vector(entries: DataFrame) -> DataFrame:
    """Sum the finite entries of a raw vector by index, returning ``(i, v)``."""
    return filter_finite_entries(entries).groupBy("i").agg(F.sum("v").alias("v"))


def transpose(entries: DataFrame) -> DataFrame:
    """Swap the row and column indices, preserving all other columns."""
    other_cols = [name for name in entries.columns if name not in ("i", "j")]
    return entries.select(col("j").alias("i"), col("i").alias("j"), *other_cols)


def add_transposed_entries(entries: DataFrame) -> DataFrame:
    """Emit each entry and its transposed copy in a single pass."""
    other_cols = [name for name in entries.columns if name not in ("i", "j")]
    return entries.select(
        expr("inline(array(struct(i, j), struct(j AS i, i AS j)))"), *other_cols
    )


def indices(entries: DataFrame) -> DataFrame:
    """Return the distinct union of row and column indices as ``i``."""
    return add_transposed_entries(entries).select("i").distinct()


def rescale(
    cells: DataFrame, index_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Scale the non-zero cells of each row ``i`` or column ``j`` to a maximum magnitude near 1.

    This avoids overflow and underflow when squaring. The divisor is a power of two, so precision
    and exact cancellation are preserved. Pass ``hot_keys`` if they are already known.
    """
    with_max_abs = (hot_keys or HotKeys.of(cells, [index_col])).with_totals(
        cells, peak=F.max(F.abs("v"))
    )
    return with_max_abs.selectExpr(
        "i", "j", "v / pow(2, least(round(log2(peak)), 1023)) AS v"
    )


def normalise_rows(cells: DataFrame) -> DataFrame:
    """Divide each cell by its row total. Values must be positive."""
    with_row_totals = with_totals(cells, ["i"], total=F.sum("v"))
    return with_row_totals.select("i", "j", (col("v") / col("total")).alias("v"))
