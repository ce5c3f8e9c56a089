"""Spark session fixture for tests that measure I/O volume."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled and more shuffle partitions than cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session
