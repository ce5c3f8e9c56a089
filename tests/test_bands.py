"""Tests that partitioning by band preserves all rows and their values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.support import matrix, rows
from warpweft.plans.bands import apply_in_bands, assign_band
from warpweft.sources.tables import ENTRY_SCHEMA


def repartition_by_band(cells):
    return apply_in_bands(
        lambda band: [band], ENTRY_SCHEMA, 7, cells.select("*", assign_band(7, "i"))
    )


def test_preserves_extreme_indices_and_values_exactly(spark):
    values = [0.0, -0.0, 0.1, 0.1, 5e-324, 1.7e308, np.inf, -np.inf, np.nan]
    cells = matrix(
        spark, [(i, *cell) for i in (-(2**63), 2**63 - 1) for cell in enumerate(values)]
    )
    assert repr(rows(repartition_by_band(cells))) == repr(rows(cells))


def test_multi_chunk_task_preserves_rows_and_colocates_keys(spark):
    cells = spark.range(2_500_000, numPartitions=1).selectExpr(
        "id % 9 AS i", "id AS j", "id / 8 v"
    )
    aggregates = count("*"), F.sum("j"), F.sum("v"), count_distinct("task")
    actual, expected = (
        rows(df.withColumn("task", spark_partition_id()).groupBy("i").agg(*aggregates))
        for df in (repartition_by_band(cells), cells)
    )
    assert actual == expected


def test_rejects_nulls_instead_of_coercing_them(spark):
    with pytest.raises(PythonException, match="null"):
        repartition_by_band(
            spark.range(3).selectExpr("id AS i", "nullif(id, 1) AS j", "1D AS v")
        ).collect()
