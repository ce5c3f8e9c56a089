"""Tests for versioned tables, stored matrices and products, including recovery and idempotency."""

from __future__ import annotations

import pytest

from tests.logs import make_edit, interrupt_before_commit, update
from tests.support import (
    configured,
    fingerprint,
    matrix,
    get_query_plan,
    count_input_records,
    rows,
)
from warpweft.jobs.appends import IncrementalProduct
from warpweft.jobs.edits import MutableMatrix, MutableProduct
from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import EDIT_SCHEMA, UPDATE_SCHEMA
from warpweft.sources.versioned import ChangeLog, KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), "k long, v double", ["k"], "v IS NULL"
    )


def test_upsert_inserts_updates_deletes_and_retains_old_versions(spark, table):
    initial_df = literal_frame(
        spark, [(1, 1.0), (2, 2.0), (3, 3.0)], "k long, v double"
    )
    table.initialise(lambda: initial_df)
    table.upsert(
        literal_frame(spark, [(2, None), (3, 30.0), (4, 4.0)], "k long, v double")
    )
    assert rows(table.read()) == [(1, 1.0), (3, 30.0), (4, 4.0)]
    assert rows(table.read(within=spark.range(2, 4).toDF("k"))) == [(3, 30.0)]
    assert rows(table.read(version=0)) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_small_change_uses_broadcast_join_and_predicate_pushdown(spark, table):
    table.initialise(
        lambda: spark.range(100_000).selectExpr("id AS k", "double(id) AS v")
    )
    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "20KB"),
        table.beside(spark.range(7, 9).toDF("k"), "v") as joined_df,
    ):
        assert "GreaterThanOrEqual(k,7), LessThanOrEqual(k,8)" in get_query_plan(
            joined_df
        )
        assert "LeftSemi, BuildRight" in get_query_plan(joined_df)
        assert rows(joined_df) == [(7, 7.0), (8, 8.0)]


def test_accumulated_changes_are_compacted_into_snapshot(spark, tmp_path, table):
    for key in range(1, 10):
        table.upsert(
            literal_frame(spark, [(key, 1.0), (key - 2, None)], "k long, v double")
        )
    assert len(list(tmp_path.glob("table/00000008-snapshot-*"))) == 1
    assert rows(table.read()) == [(8, 1.0), (9, 1.0)]
    assert rows(table.read(version=3)) == [(2, 1.0), (3, 1.0)]


def test_change_log_is_compacted_and_visible_to_other_readers(spark, tmp_path):
    writer, reader = (
        ChangeLog(spark, str(tmp_path), "k long", ["k"]) for _ in range(2)
    )
    for version in range(1, 75):
        writer.append(literal_frame(spark, [(version,)], "k long"))
        assert reader.version == version
    assert len({path.rpartition("/")[0] for path in reader.history().inputFiles()}) == 4
    assert rows(reader.history()) == [(version,) for version in range(1, 75)]
    assert rows(reader.changes(7, 66)) == [(version,) for version in range(7, 67)]


def test_small_batch_avoids_full_scan_of_large_store(spark, tmp_path):
    def make_hashed_matrix(i, j):
        return spark.range(600_000).selectExpr(
            f"xxhash64({i}) i", f"xxhash64({j}) j", "1D v"
        )

    left = make_hashed_matrix("id DIV 2", "id")
    right = make_hashed_matrix("id", "id % 1000")
    cells = list(enumerate(left.filter("pmod(i, 100) = 0").take(10)))
    updates = [update(n, "M", i, k, 2.0) for n, (i, k, _) in cells]
    updates += [update(-n, "N", k, 7, 2.0) for n, (_, k, _) in cells]
    updates = literal_frame(spark, updates, UPDATE_SCHEMA)
    edits = literal_frame(
        spark, [make_edit(n, i, k, 5.0, 1) for n, (i, k, _) in cells], EDIT_SCHEMA
    )

    incremental = IncrementalProduct(spark, str(tmp_path / "growing"), left, right)
    mutable = MutableProduct(spark, str(tmp_path / "edited"), right, left)
    assert 0 < count_input_records(spark, lambda: incremental.append(updates)) < 60_000
    assert 0 < count_input_records(spark, lambda: mutable.refresh(edits)) < 60_000
    assert (
        incremental.read().filter("v = 3").count()
        == mutable.read().filter("v = 5").count()
        == 10
    )


def test_interrupted_merge_leaves_previous_version_readable(spark, tmp_path):
    stored = MutableMatrix(spark, str(tmp_path), matrix(spark, "0,0,1 0,1,2"))
    edits = literal_frame(
        spark, [make_edit(1, 0, 0, None, 1), make_edit(2, 5, 5, 0.0, 1)], EDIT_SCHEMA
    )
    with interrupt_before_commit(f"{tmp_path}/cells"), pytest.raises(InterruptedError):
        stored.merge(edits)
    assert rows(stored.read()) == [(0, 0, 1.0, None), (0, 1, 2.0, None)]
    stored.merge(edits)
    assert rows(stored.read()) == [(0, 1, 2.0, None), (5, 5, 0.0, 2)]


def test_stale_and_replayed_edits_are_ignored(spark, tmp_path):
    stored = MutableMatrix(spark, str(tmp_path))
    edits = [
        make_edit(5, 0, 0, None, 2),
        make_edit(6, 1, 1, 7.0, 2),
        make_edit(7, 2, 2, 1.0, 2, kind="SET"),
    ]
    stored.merge(literal_frame(spark, edits, EDIT_SCHEMA))
    expected_fingerprint = fingerprint(tmp_path)
    stale_edits = [make_edit(9, 0, 0, 3.0, 1), make_edit(4, 1, 1, 3.0, 2)]
    stored.merge(literal_frame(spark, edits + stale_edits, EDIT_SCHEMA))
    assert fingerprint(tmp_path) == expected_fingerprint
    assert rows(stored.read()) == [(1, 1, 7.0, 6)]
    assert rows(stored.quarantined().select("edit_id")) == [(7,)]


def test_append_is_idempotent_across_retries_and_redelivery(spark, tmp_path):
    def open_product():
        left = matrix(spark, "0,0,1 7,7,1")
        right = matrix(spark, "0,0,10 7,7,1")
        return IncrementalProduct(spark, str(tmp_path), left, right)

    with (
        interrupt_before_commit(f"{tmp_path}/product"),
        pytest.raises(InterruptedError),
    ):
        open_product()
    assert rows(open_product().read()) == [(0, 0, 10.0, 1), (7, 7, 1.0, 1)]

    updates = [update(1, "M", 0, 0, 2.0, made=None), update(2, "N", 0, 1, 100.0)]
    with (
        interrupt_before_commit(f"{tmp_path}/updates"),
        pytest.raises(InterruptedError),
    ):
        open_product().append(literal_frame(spark, updates, UPDATE_SCHEMA))
    with (
        interrupt_before_commit(f"{tmp_path}/product"),
        pytest.raises(InterruptedError),
    ):
        open_product().append(literal_frame(spark, updates, UPDATE_SCHEMA))
    changes = open_product().append(literal_frame(spark, updates, UPDATE_SCHEMA))
    assert rows(changes) == [(0, 0, 10.0, 30.0), (0, 1, None, 300.0)]

    expected_fingerprint = fingerprint(tmp_path)
    redelivered = [update(1, "M", 0, 0, 2.0, made=None, arrived=999), *updates]
    assert (
        open_product()
        .append(literal_frame(spark, redelivered, UPDATE_SCHEMA))
        .isEmpty()
    )
    assert fingerprint(tmp_path) == expected_fingerprint
    assert rows(open_product().read()) == [
        (0, 0, 30.0, 2),
        (0, 1, 300.0, 2),
        (7, 7, 1.0, 1),
    ]


def test_refresh_deletes_cells_without_terms_and_leaves_no_rounding_error(
    spark, tmp_path
):
    def open_product():
        left = matrix(spark, "0,0,1e30 0,1,1 1,0,1 2,1,4")
        return MutableProduct(spark, str(tmp_path), matrix(spark, "0,0,1 1,0,3"), left)

    deletes = [
        make_edit(1, 0, 0, None, 1),
        make_edit(2, 1, 0, None, 1),
        make_edit(4, 9, 0, None, 1),
    ]
    edits = literal_frame(spark, [*deletes, make_edit(3, 3, 1, 2.0, 1)], EDIT_SCHEMA)
    product = open_product()
    with (
        interrupt_before_commit(f"{tmp_path}/product"),
        pytest.raises(InterruptedError),
    ):
        product.refresh(edits)
    assert rows(open_product().refresh(edits)) == [
        (0, 0, 1e30, 3.0, "update"),
        (1, 0, 1.0, None, "delete"),
        (3, 0, None, 6.0, "insert"),
    ]
    expected_fingerprint = fingerprint(tmp_path)
    assert (
        open_product().refresh(edits).isEmpty()
        and fingerprint(tmp_path) == expected_fingerprint
    )
    assert rows(open_product().read()) == [(0, 0, 3.0), (2, 0, 12.0), (3, 0, 6.0)]
