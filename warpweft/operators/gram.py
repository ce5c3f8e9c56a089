"""Sparse, dense and exact (correctly rounded) computation of the Gram matrix ``M.T @ M``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    exists,
    expr,
    isnull,
    posexplode,
    size,
    struct,
)

from warpweft.functions.vectors import to_matrix
from warpweft.operators.entries import drop_null_entries, sum_cells, transpose
from warpweft.operators.product import join_cells, product_terms, product_term
from warpweft.plans.lineage import store_if_large
from warpweft.plans.sizes import repartition_across_cores

# Maximum vector length for the dense path. Each task's square accumulator is 32 MB at this width.
_MAX_DENSE_WIDTH = 2048

# The product of two floats has 48 significant bits. Products are binned by 8 binary orders of
# magnitude; shifting one by 50 bits from its bin's lower bound makes it an integer below 2**59,
# even if rounding in the logarithm assigns it to an adjacent bin.
_BIN_BITS, _SHIFT_BITS = 8, 50


def column_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the cell pairs that contribute to ``left.T @ right`` on and above the diagonal."""
    return join_cells(transpose(left), right).filter("i <= j")


def sparse_gram(cells: DataFrame) -> DataFrame:
    """Compute inner products of columns ``i <= j`` that share a row. Materialize ``cells`` first."""
    return (
        column_pairs(cells, cells)
        .groupBy("i", "j")
        .agg(F.sum(product_term()).alias("v"))
    )


def dense_gram(rows: DataFrame) -> DataFrame:
    """Compute the Gram matrix of ``(i, vec)`` rows with unique ``i``, treating nulls as missing.

    Each task multiplies its vectors with BLAS and emits one partial matrix, so shuffle size does
    not grow with the row count. Vectors that contain nulls or exceed ``_MAX_DENSE_WIDTH`` fall
    back to the sparse product.
    """
    use_dense = (size("vec") <= _MAX_DENSE_WIDTH) & ~exists("vec", isnull)
    partials = (
        rows.filter(use_dense)
        .select("vec")
        .mapInArrow(_compute_partial_gram, "i int, j int, v double")
    )
    sparse_entries = drop_null_entries(
        rows.filter(~use_dense).select("i", posexplode("vec").alias("j", "v"))
    )
    sparse_entries = store_if_large(
        sparse_entries.withColumn("v", col("v").cast("double"))
    )
    return sum_cells(
        partials.unionByName(product_terms(transpose(sparse_entries), sparse_entries))
    )


def exact_gram(block: DataFrame, width: int) -> DataFrame:
    """Compute the upper triangle of the Gram matrix with exact sums, each rounded once.

    The block must hold floats widened to doubles. Integer addition is order-independent, so each
    product is scaled to an integer within its magnitude bin and summed as a decimal. Only the bin
    totals (at most 70 per cell) are combined as fractions.
    """
    products = ", ".join(
        f"struct({i} AS i, {j} AS j, vec[{i}] * vec[{j}] AS v)"
        for i, j in zip(*np.triu_indices(width))
    )
    exponent = (
        f"coalesce(floor(log2(abs(v)) / {_BIN_BITS}), 0) * {_BIN_BITS} - {_SHIFT_BITS}"
    )
    bin_totals = (
        repartition_across_cores(block)
        .selectExpr(f"inline(array({products}))")
        .withColumn("exponent", expr(exponent))
        .groupBy("i", "j", "exponent")
        .agg(
            expr("sum(CAST(bigint(v * pow(2, -exponent)) AS decimal(28, 0)))").alias(
                "units"
            )
        )
    )
    bins_by_cell = bin_totals.groupBy("i", "j").agg(
        collect_list(struct("exponent", "units")).alias("bins")
    )
    round_udf = arrow_udf(_round_to_doubles, "double")
    return bins_by_cell.select("i", "j", round_udf("bins").alias("v"))


def _compute_partial_gram(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((0, 0))
    for batch in batches:
        lengths = pc.list_value_length(batch["vec"])
        # Process each length separately: zero-padding short vectors could introduce inf * 0 = NaN.
        for width in pc.unique(lengths).to_pylist():
            vectors = to_matrix(
                batch["vec"].filter(pc.equal(lengths, width)), width
            ).astype(float)
            gram = np.pad(gram, (0, max(width - len(gram), 0)))
            with np.errstate(invalid="ignore", over="ignore"):
                gram[:width, :width] += vectors.T @ vectors
    i, j = np.indices(gram.shape, dtype=np.int32)
    yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "v": gram.ravel()})


def _round_to_doubles(cells: pa.Array) -> pa.Array:
    exact_sums = (
        sum(
            int(bin_total["units"]) * Fraction(2) ** bin_total["exponent"]
            for bin_total in bins
        )
        for bins in cells.to_pylist()
    )
    return pa.array([float(exact_sum) for exact_sum in exact_sums], pa.float64())
