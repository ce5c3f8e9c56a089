"""Incrementally maintain a stored matrix product as entries are appended to its operands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from warpweft.operators.entries import drop_null_entries
from warpweft.operators.product import multiply_with_term_counts
from warpweft.plans.lineage import union_all
from warpweft.sources.tables import LEFT, OPERANDS, RIGHT, UPDATE_SCHEMA
from warpweft.sources.versioned import ChangeLog, RunningSumTable

# Rows that match on these columns are duplicate deliveries of the same update.
UPDATE_DEDUP_KEYS = ("update_id", "operand", "i", "j", "v", "made_at")


def filter_valid_updates(
    updates: DataFrame, operands: Sequence[str] = OPERANDS
) -> DataFrame:
    """Keep updates that append a non-null entry to one of ``operands``."""
    return drop_null_entries(updates).filter(col("operand").isin(*operands))


class UpdateLedger(ChangeLog):
    """A deduplicated log of accepted updates, each stored in the batch that first delivered it.

    Unlike a watermark, the ledger detects duplicates however late they arrive. It is organised by
    shared index ``k``, so a batch reads only the history for its own indices and update ID range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dedup_keys: Sequence[str] = UPDATE_DEDUP_KEYS,
    ) -> None:
        super().__init__(
            spark, path, f"{UPDATE_SCHEMA}, k long", ["k", "operand", "update_id"]
        )
        self._identity = ["k", *dedup_keys]

    def record(self, updates: DataFrame) -> None:
        """Deduplicate the updates and append any that are not already in the ledger."""
        updates = _with_shared_index(updates)
        min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
        existing = self.history(near=updates).filter(
            col("update_id").between(min_id, max_id)
        )
        batch = updates.groupBy(*self._identity).agg(
            F.min("arrived_at").alias("first_arrival")
        )
        join_conditions = [
            batch[key].eqNullSafe(existing[key]) for key in self._identity
        ]
        new_updates = batch.join(existing, join_conditions, "left_anti")
        self.append(new_updates.withColumn("arrived_at", col("first_arrival")))


class IncrementalProduct:
    """The matrix product ``(left + appended) @ (right + appended)``, stored under ``path``.

    Updates are written to a ledger first, and each ledger version is applied to the product exactly
    once. Any interrupted call is therefore safe to retry with the same or overlapping updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        left: DataFrame | None = None,
        right: DataFrame | None = None,
        growing: Sequence[str] = OPERANDS,
    ) -> None:
        """Open the store and write the initial product if it does not exist.

        ``left`` and ``right`` are the initial entries, empty if omitted. They are copied to the
        ledger so a batch can find matching entries without a full scan of either operand. Only
        the operands listed in ``growing`` accept updates.
        """
        initial_entries = [
            entries.select("i", "j", "v", lit(operand).alias("operand"))
            for operand, entries in zip(OPERANDS, (left, right))
            if entries is not None
        ]
        self._growing = growing
        self._ledger = UpdateLedger(spark, f"{path}/updates")
        if initial_entries:
            self._ledger.initialise(
                lambda: _with_shared_index(union_all(initial_entries))
            )
        self._product = RunningSumTable(spark, f"{path}/product", "i long, j long")
        if left is not None and right is not None:
            self._product.initialise(lambda: multiply_with_term_counts(left, right))

    def append(self, updates: DataFrame) -> DataFrame:
        """Merge updates into the product and return the changes as ``(i, j, old_v, new_v)``."""
        self._ledger.record(filter_valid_updates(updates, self._growing))
        versions = self._product.unseen_versions(self._ledger)
        for version in versions:
            self._product.add(self._new_terms(version))
        changes = self._product.changes(versions.start, versions.stop - 1)
        return changes.selectExpr("i", "j", "old_v", "v AS new_v")

    def read(self) -> DataFrame:
        """Return the current product as ``(i, j, v, n_terms)``."""
        return self._product.read().drop("old_v")

    def _new_terms(self, version: int) -> DataFrame:
        """Compute this version's delta ``dM @ (N + dN) + M @ dN``, counting each new pair once."""
        new_updates = self._ledger.changes(version, version)

        def compute_operand_terms(operand: str) -> DataFrame:
            delta = new_updates.filter(col("operand") == operand)
            history = self._ledger.history(
                version if operand == LEFT else version - 1, near=delta
            )
            left, right = (delta, history) if operand == LEFT else (history, delta)
            return multiply_with_term_counts(
                _select_operand_entries(left, LEFT),
                _select_operand_entries(right, RIGHT),
            )

        return (
            union_all(map(compute_operand_terms, self._growing))
            .groupBy("i", "j")
            .agg(F.sum("v").alias("v"), F.sum("n_terms").alias("n_terms"))
        )


def _with_shared_index(updates: DataFrame) -> DataFrame:
    return updates.withColumn("k", expr(f"if(operand = '{LEFT}', j, i)"))


def _select_operand_entries(updates: DataFrame, operand: str) -> DataFrame:
    return updates.filter(col("operand") == operand).select("i", "j", "v")
