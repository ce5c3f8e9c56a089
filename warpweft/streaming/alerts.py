"""Streaming alerts for shared indices whose join fan-out makes multiplication expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from warpweft.jobs.appends import UPDATE_DEDUP_KEYS, UpdateLedger, filter_valid_updates
from warpweft.plans.lineage import MaterializedFrame
from warpweft.plans.ordering import top_n_per_group
from warpweft.plans.skew import lookup
from warpweft.sources.tables import LEFT
from warpweft.sources.versioned import KeyedTable
from warpweft.streaming.running import StreamConfig


class FanoutAlerts:
    """Maintain one alert per index ``k`` whose left count times right count reaches ``threshold``.

    An alert records the arrival time at which the threshold was first reached and both counts at
    that time. Later entries for an alerted index are skipped, so hot keys soon stop adding work.
    An alert is only revised when an out-of-order file contains an earlier arrival.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: int = 25) -> None:
        self._threshold = threshold
        self._deliveries = UpdateLedger(
            spark, f"{path}/updates", [*UPDATE_DEDUP_KEYS, "arrived_at"]
        )
        schema = "k long, alert_at timestamp, n_left long, n_right long"
        self._alerts = KeyedTable(spark, f"{path}/alerts", schema, ["k"])

    def start(self, updates: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the query that monitors updates to both operands."""
        return [config.each_batch("alerts", filter_valid_updates(updates), self._check)]

    def read(self) -> DataFrame:
        """Return the current alerts as ``(k, alert_at, n_left, n_right)``."""
        return self._alerts.read()

    def _check(self, updates: DataFrame) -> None:
        self._deliveries.record(updates)
        for version in self._alerts.unseen_versions(self._deliveries):
            with MaterializedFrame(self._open_arrivals(version)) as arrivals:
                alerts = find_first_threshold_crossings(arrivals.frame, self._threshold)
                self._alerts.upsert(alerts, keep_empty=True)

    def _open_arrivals(self, version: int) -> DataFrame:
        """Return each update's first arrival for indices whose alert may change in this version."""
        updated_keys = (
            self._deliveries.changes(version, version)
            .groupBy("k")
            .agg(F.min("arrived_at").alias("earliest"))
        )
        alerts = self._alerts.read(within=updated_keys.select("k")).withColumnRenamed(
            "k", "alerted"
        )
        has_earlier_alert = expr("k = alerted AND alert_at < earliest")
        candidate_keys = updated_keys.join(alerts, has_earlier_alert, "left_anti")
        history = self._deliveries.history(version, near=candidate_keys)
        return (
            lookup(history, candidate_keys.select("k"), ["k"], "left_semi")
            .groupBy("k", *UPDATE_DEDUP_KEYS)
            .agg(F.min("arrived_at").alias("arrived_at"))
            .select("k", (col("operand") == LEFT).alias("is_left"), "arrived_at")
        )


def find_first_threshold_crossings(arrivals: DataFrame, threshold: int) -> DataFrame:
    """Compute alerts from entries with columns ``(k, is_left, arrived_at)``.

    Capping both counts at the threshold does not change when their product reaches it, so the
    running count needs only ``threshold`` entries per side. The reported counts are not capped.
    """
    earliest = top_n_per_group(arrivals, ["k", "is_left"], ["arrived_at"], threshold)
    window = Window.partitionBy("k").orderBy("arrived_at")
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    alert_times = (
        earliest.withColumn("n_terms", n_left.over(window) * n_right.over(window))
        .filter(col("n_terms") >= threshold)
        .groupBy("k")
        .agg(F.min("arrived_at").alias("alert_at"))
    )
    return (
        lookup(arrivals, alert_times, ["k"])
        .filter("arrived_at <= alert_at")
        .groupBy("k", "alert_at")
        .agg(n_left.alias("n_left"), n_right.alias("n_right"))
    )
