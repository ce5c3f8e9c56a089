"""A stored matrix with cell upserts and deletes, and its incrementally maintained product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, struct, when

from warpweft.functions.numbers import is_finite
from warpweft.operators.entries import transpose
from warpweft.operators.product import multiply_cells, join_cells_by_row, product_term
from warpweft.plans.lineage import MaterializedFrame
from warpweft.sources.tables import EDIT_SCHEMA, ENTRY_SCHEMA
from warpweft.sources.versioned import ChangeLog, KeyedTable


class MutableMatrix:
    """A matrix stored under ``path``, with last-write-wins edits ordered by timestamp and ID.

    Each cell stores the timestamp and ID of its latest edit, and deleted cells remain as tombstones
    with a null value. Stale or replayed edits are therefore no-ops, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cells: DataFrame | None = None,
        finite_only: bool = False,
    ) -> None:
        """Open the store, writing ``cells`` as the initial version if none exists.

        With ``finite_only``, edits that set a cell to NaN or infinity are invalid.
        """
        schema = f"{ENTRY_SCHEMA}, edited_at timestamp, edit_id long"
        self.table = KeyedTable(spark, f"{path}/cells", schema, ["i", "j"])
        self._quarantine = ChangeLog(
            spark, f"{path}/quarantine", EDIT_SCHEMA, ["edit_id"]
        )
        self._finite_only = finite_only
        if cells is not None:
            self.table.initialise(lambda: cells)

    def merge(self, edits: DataFrame) -> None:
        """Upsert valid edits that are newer than the stored cells, and quarantine invalid edits."""
        invalid_edits = (
            edits.filter(~self._is_valid()).select(*self._quarantine.columns).distinct()
        )
        self._quarantine.append(
            invalid_edits.subtract(self._quarantine.history(near=invalid_edits))
        )

        value = when(col("edit_kind") == "set", col("v")).alias("v")
        latest_edits = (
            edits.filter(self._is_valid())
            .groupBy("i", "j")
            .agg(F.max(struct("edited_at", "edit_id", value)).alias("edit"))
            .select("i", "j", "edit.*")
        )
        is_newer = "held.edit_id IS NULL OR struct(edited_at, edit_id) > held"
        with self.table.beside(
            latest_edits, "struct(edited_at, edit_id) AS held"
        ) as joined:
            self.table.upsert(joined.filter(is_newer))

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted cells with their latest ``edit_id`` (null if never edited)."""
        return (
            self.table.read(version)
            .filter("v IS NOT NULL")
            .select("i", "j", "v", "edit_id")
        )

    def quarantined(self) -> DataFrame:
        """Return all invalid edits received so far, deduplicated."""
        return self._quarantine.changes()

    def _is_valid(self) -> Column:
        has_value = is_finite("v") if self._finite_only else isnotnull("v")
        edit_kind = col("edit_kind")
        is_valid_operation = (edit_kind == "delete") | (
            (edit_kind == "set") & has_value
        )
        return (isnotnull("i") & isnotnull("j") & is_valid_operation).eqNullSafe(True)


class MutableProduct:
    """The product of a mutable left matrix and a fixed right matrix, stored under ``path``.

    Affected cells are recomputed from the current left matrix. Subtracting retracted terms
    instead would accumulate floating-point error with every edit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        right: DataFrame,
        left: DataFrame | None = None,
    ) -> None:
        """Open the store. ``left`` is the initial left matrix, which is empty if omitted."""
        self._right = ChangeLog(spark, f"{path}/right", ENTRY_SCHEMA, ["i", "j"])
        self._right.initialise(lambda: right)
        self.matrix = MutableMatrix(spark, f"{path}/matrix", left, finite_only=True)
        self._product = KeyedTable(
            spark,
            f"{path}/product",
            f"{ENTRY_SCHEMA}, old_v double",
            ["i", "j"],
            "v IS NULL",
        )
        if left is not None:
            initial_cells = self.matrix.table.history(version=0).select("i", "j", "v")
            self._product.initialise(
                lambda: multiply_cells(initial_cells, self._right.history())
            )

    def refresh(self, edits: DataFrame) -> DataFrame:
        """Merge edits and return the change feed as ``(i, j, old_v, new_v, change_kind)``."""
        self.matrix.merge(edits)
        pending_versions = self._product.unseen_versions(self.matrix.table)
        for version in pending_versions:
            self._apply(version)
        change_kind = (
            when(isnull("old_v"), "insert")
            .when(isnull("v"), "delete")
            .otherwise("update")
        )
        return self._product.changes(
            pending_versions.start, pending_versions.stop - 1
        ).select(
            "i", "j", "old_v", col("v").alias("new_v"), change_kind.alias("change_kind")
        )

    def read(self) -> DataFrame:
        """Return the current product."""
        return self._product.read().drop("old_v")

    def _apply(self, version: int) -> None:
        """Recompute the product cells affected by one version of the left matrix.

        Each edited cell is also added to the join input as a null-valued marker, which flags the
        affected product cells. A cell with only marker terms sums to null and is deleted.
        """
        edited_keys = self.matrix.table.changes(version, version).select("i", "j")
        affected_rows = self.matrix.table.read(
            version, within=edited_keys.select("i").distinct()
        )
        live_cells = affected_rows.filter("v IS NOT NULL").select("i", "j", "v")
        with MaterializedFrame(
            live_cells.unionByName(edited_keys, allowMissingColumns=True)
        ) as left:
            sums = (
                join_cells_by_row(
                    left.frame, self._right.history(near=transpose(left.frame))
                )
                .groupBy("i", "j")
                .agg(
                    F.sum(product_term()).alias("v"),
                    bool_or(isnull("mv")).alias("is_touched"),
                )
            )
            with self._product.beside(
                sums.filter("is_touched"), "v AS old_v"
            ) as changes:
                changes_to_apply = changes.filter("v IS NOT NULL OR old_v IS NOT NULL")
                self._product.upsert(changes_to_apply, keep_empty=True)
