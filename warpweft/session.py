"""SparkSession builder with the recommended settings for warpweft jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.app.name": "warpweft",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds one row per matrix cell, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterations generate identical code; these two settings let them reuse the compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Operators do not require these settings and never modify the session they are given.
    """
    conf = SparkConf().setAll(
        [*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()]
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
