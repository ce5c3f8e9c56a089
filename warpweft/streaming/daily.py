"""Daily event-time scoring of streamed left entries against a static vector."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from warpweft.jobs.appends import UpdateLedger
from warpweft.operators.entries import filter_finite_entries
from warpweft.plans.skew import lookup
from warpweft.sources.tables import LEFT
from warpweft.sources.versioned import RunningSumTable
from warpweft.streaming.running import StreamConfig

_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_DAY = timedelta(days=1) // _MICROSECOND


class DailyScores:
    """Maintain each row's dot product with ``vector`` per UTC day of ``made_at``, under ``path``.

    Lateness is determined from each record's own event and arrival times. A watermark would
    depend on previously seen records, so batch boundaries or a producer whose clock runs ahead
    would change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vector: DataFrame,
        allowed_delay: timedelta = timedelta(hours=24),
    ) -> None:
        self._elements = vector.selectExpr("i AS j", "v AS x")
        self._allowed_delay = allowed_delay
        self._ledger = UpdateLedger(spark, f"{path}/updates")
        self._scores = RunningSumTable(spark, f"{path}/scores", "made_on date, i long")
        self.late_path = f"{path}/late"

    def start(self, updates: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start scoring updates; those that are late or lack ``made_at`` go to ``late_path``."""
        left = updates.filter(col("operand") == LEFT)
        delay = unix_micros("arrived_at") - unix_micros("made_at")
        is_on_time = (delay <= self._allowed_delay // _MICROSECOND).eqNullSafe(True)
        return [
            config.each_batch(
                "scores", filter_finite_entries(left.filter(is_on_time)), self._add
            ),
            config.to_files("late", left.filter(~is_on_time), self.late_path),
        ]

    def read(self) -> DataFrame:
        """Return the current scores as ``(made_on, i, v, n_terms)``, including incomplete days."""
        return self._scores.read().drop("old_v")

    def _add(self, updates: DataFrame) -> None:
        self._ledger.record(updates)
        for version in self._scores.unseen_versions(self._ledger):
            terms = lookup(
                self._ledger.changes(version, version), self._elements, ["j"]
            )
            self._scores.add(
                terms.groupBy(_to_utc_date("made_at").alias("made_on"), "i").agg(
                    expr("sum(v * x)").alias("v"), count("*").alias("n_terms")
                )
            )


def _to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column; a cast would use the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")
