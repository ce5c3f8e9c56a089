"""Cell-level analysis of a matrix product: term attribution, pruning and top-k ranking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnull, struct

from warpweft.functions.runs import Columns, Runs, sort_by, take
from warpweft.operators.product import (
    choose_band_count,
    multiply_cells,
    multiply_with_hot_rows,
    multiply_in_bands,
    join_cells_by_row,
    product_term,
)
from warpweft.plans.lineage import store_if_large
from warpweft.plans.ordering import top_n_per_group


def explain_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each product cell with its top contributing shared index and sum of absolute terms.

    A larger gap between ``abs_sum`` and ``|v|`` indicates more cancellation between terms.
    """
    ranking_key = struct(
        -F.abs(product_term()),
        col("k").alias("main_k"),
        product_term().alias("main_term"),
    )
    return (
        join_cells_by_row(left, right)
        .groupBy("i", "j")
        .agg(
            F.sum(product_term()).alias("v"),
            F.sum(F.abs(product_term())).alias("abs_sum"),
            F.count("*").alias("n_shared"),
            F.min(ranking_key).alias("main"),
        )
        .select("i", "j", "v", "abs_sum", "n_shared", "main.main_k", "main.main_term")
    )


def multiply_and_prune(left: DataFrame, right: DataFrame, ratio: float) -> DataFrame:
    """Return non-zero product cells whose magnitude is at least ``ratio`` times the row's largest."""
    product, hot_rows = multiply_with_hot_rows(left, right)
    with_row_max = hot_rows.with_totals(
        product.filter("v <> 0"), peak=F.max(F.abs("v"))
    )
    return with_row_max.filter(F.abs("v") >= ratio * col("peak")).select("i", "j", "v")


def multiply_top_k_per_row(left: DataFrame, right: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` cells of each product row, breaking ties by lowest column index."""

    def select_top_k(cells: Columns) -> Columns:
        # As in Spark, NaN ranks above every number.
        ranked = sort_by(cells, cells["i"], ~np.isnan(cells["v"]), -cells["v"])
        ranked["place"] = Runs(ranked["i"]).places()
        return take(ranked, ranked["place"] <= count)

    if n_bands := choose_band_count(left, right):
        schema = "i long, place int, j long, v double"
        return multiply_in_bands(left, right, n_bands, select_top_k, schema)
    top_k = top_n_per_group(multiply_cells(left, right), ["i"], [desc("v"), "j"], count)
    return top_k.select("i", "place", "j", "v")


def recommend_unseen(cells: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unseen columns for each row, scored by ``cells @ links``.

    Every column gets a self-link with a null weight. The resulting term flags the columns a row
    already has, so the product aggregation identifies them without a separate anti-join.
    """
    self_links = cells.select("j").distinct().withColumn("i", col("j"))
    scores = (
        join_cells_by_row(
            cells,
            store_if_large(links.unionByName(self_links, allowMissingColumns=True)),
        )
        .groupBy("i", "j")
        .agg(F.sum(product_term()).alias("score"), bool_or(isnull("nv")).alias("seen"))
        .filter("score > 0 AND NOT seen")
    )
    top_k = top_n_per_group(scores, ["i"], [desc("score"), "j"], count)
    return top_k.select("i", "place", "j", "score")
