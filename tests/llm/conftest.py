"""Edge-case and empty corpus fixtures used to test every operator."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import make_edge_case_rows, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, "documents", make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return table(spark, "documents", [])
