"""Multi-batch tests for the streaming jobs, covering restarts, failures and out-of-order data."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.logs import make_edit, interrupt_before_commit, update
from tests.odd_tables import START, write_rows
from tests.support import configured, matrix, rows, write_lines
from warpweft import cli
from warpweft.jobs.appends import IncrementalProduct
from warpweft.jobs.edits import MutableProduct
from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import (
    EDIT_SCHEMA,
    ENTRY_SCHEMA,
    UPDATE_SCHEMA,
    VECTOR_SCHEMA,
)
from warpweft.streaming.alerts import FanoutAlerts
from warpweft.streaming.assembly import TextCellAggregator
from warpweft.streaming.daily import DailyScores
from warpweft.streaming.products import start_append_queries, start_edit_queries
from warpweft.streaming.running import (
    StreamConfig,
    read_edit_stream,
    read_line_stream,
    await_queries,
    read_update_stream,
)


class JobDirectories:
    """The input, store and checkpoint directories of one streaming job."""

    def __init__(self, folder):
        self.inbox = str(folder / "inbox")
        self.store = str(folder / "store")
        self.schedule = StreamConfig(str(folder / "progress"))
        os.mkdir(self.inbox)

    def land(self, *records, schema=UPDATE_SCHEMA):
        path = f"{self.inbox}/{len(os.listdir(self.inbox))}.parquet"
        write_rows(path, list(records), schema)
        return path


@pytest.fixture
def site(spark, tmp_path):
    return JobDirectories(tmp_path)


def test_text_is_aggregated_exactly_once_after_failure(spark, tmp_path, site):
    def run_job():
        job = TextCellAggregator(spark, site.store)
        await_queries(
            job.start({"M": read_line_stream(spark, site.inbox, 1)}, site.schedule)
        )
        return job

    # The header and the short line are synthetic examples of malformed input.
    write_lines(tmp_path / "inbox/a.txt", "i,j,v 0,0,1 +0,00,2 1,1,5")
    run_job()
    write_lines(tmp_path / "inbox/b.txt", "0,0,4 2,2")
    with interrupt_before_commit(f"{site.store}/cells"), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    job = run_job()
    assert rows(job.read()) == [("M", 0, 0, 7.0, 3), ("M", 1, 1, 5.0, 1)]
    rejected = spark.read.parquet(job.quarantine_path).select("line_text")
    assert rows(rejected) == [("2,2",), ("i,j,v",)]


def test_each_pair_is_counted_once_regardless_of_arrival_order(spark, site):
    def run_job():
        product = IncrementalProduct(spark, site.store)
        await_queries(
            start_append_queries(
                product, read_update_stream(spark, site.inbox, 1), site.schedule
            )
        )
        return rows(product.read())

    site.land(update(1, "M", 0, 5, 2.0), update(2, "N", 5, 0, 3.0))
    assert run_job() == [(0, 0, 6.0, 1)]
    site.land(update(3, "N", 5, 0, 10.0), update(1, "M", 0, 5, 2.0, arrived=5000))
    os.utime(site.land(update(4, "M", 0, 5, 1.0, made=None)), (1e9, 1e9))
    with interrupt_before_commit(f"{site.store}/product"), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert run_job() == [(0, 0, 39.0, 4)]


def test_updates_to_static_right_operand_are_ignored(spark, site):
    site.land(update(1, "M", 0, 5, 2.0), update(2, "N", 5, 0, 3.0))
    product = IncrementalProduct(
        spark, site.store, right=matrix(spark, "5,1,4 5,1,4"), growing=["M"]
    )
    await_queries(
        start_append_queries(
            product, read_update_stream(spark, site.inbox), site.schedule
        )
    )
    assert rows(product.read()) == [(0, 1, 16.0, 2)]


def test_late_stale_edit_does_not_restore_deleted_cell(spark, site):
    def run_job(*edits):
        site.land(*edits, schema=EDIT_SCHEMA)
        product = MutableProduct(spark, site.store, matrix(spark, "0,0,10"))
        await_queries(
            start_edit_queries(
                product, read_edit_stream(spark, site.inbox), site.schedule
            )
        )
        return rows(product.read())

    assert run_job(make_edit(1, 0, 0, 1.0, 1), make_edit(2, 1, 0, 2.0, 1)) == [
        (0, 0, 10.0),
        (1, 0, 20.0),
    ]
    assert run_job(make_edit(4, 0, 0, None, 3)) == [(1, 0, 20.0)]
    assert run_job(make_edit(3, 0, 0, 5.0, 2), make_edit(5, 1, 0, 0.0, 1)) == [
        (1, 0, 0.0)
    ]


def test_daily_scores_use_utc_days_and_per_record_lateness(spark, site):
    def run_job(*updates):
        site.land(*updates)
        job = DailyScores(
            spark, site.store, literal_frame(spark, [(0, 10.0)], "i long, v double")
        )
        with configured(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
            await_queries(
                job.start(read_update_stream(spark, site.inbox), site.schedule)
            )
        return job

    future_dated_update = update(2, "M", 7, 0, 2.0, made=240, arrived=23)
    run_job(update(1, "M", 7, 0, 1.0, made=23, arrived=23), future_dated_update)
    job = run_job(
        update(1, "M", 7, 0, 1.0, made=23, arrived=40),
        update(3, "M", 7, 0, 4.0, made=23, arrived=47),
        update(4, "M", 7, 0, 8.0, made=23, arrived=47.001),
        update(5, "M", 7, 0, 16.0, made=None, arrived=48),
    )
    assert rows(job.read()) == [
        (date(2025, 3, 3), 7, 50.0, 2),
        (date(2025, 3, 13), 7, 20.0, 1),
    ]
    assert rows(spark.read.parquet(job.late_path).select("update_id")) == [(4,), (5,)]


def test_alert_is_revised_only_by_update_with_earlier_arrival_time(spark, site):
    def run_job(*updates):
        site.land(*updates)
        job = FanoutAlerts(spark, site.store, threshold=2)
        await_queries(job.start(read_update_stream(spark, site.inbox), site.schedule))
        return [tuple(alert.values()) for alert in job.read().toArrow().to_pylist()]

    left_updates = [update(n, "M", n, 9, 1.0, arrived=n) for n in range(1, 6)]
    assert run_job(*left_updates) == []
    expected_alerts = [(9, START + timedelta(hours=6), 5, 1)]
    assert run_job(update(6, "N", 9, 0, 0.0, arrived=6)) == expected_alerts
    assert (
        run_job(update(7, "N", 9, 1, 1.0, arrived=7), *left_updates) == expected_alerts
    )
    assert run_job(update(6, "N", 9, 0, 0.0, arrived=3)) == [
        (9, START + timedelta(hours=3), 3, 1)
    ]


def test_query_with_processing_time_trigger_stays_active(spark, site):
    product = IncrementalProduct(
        spark, site.store, right=matrix(spark, "0,0,1"), growing=["M"]
    )
    config = StreamConfig(site.schedule.checkpoint_path, interval="200 milliseconds")
    site.land(update(1, "M", 0, 0, 2.0))
    (query,) = start_append_queries(
        product, read_update_stream(spark, site.inbox), config
    )
    try:
        query.processAllAvailable()
        assert query.isActive and rows(product.read()) == [(0, 0, 2.0, 1)]
    finally:
        query.stop()


def test_cli_runs_each_streaming_job(spark, tmp_path, site):
    right, vector, edits = (
        str(tmp_path / name) for name in ("right", "vector", "edits")
    )
    write_rows(right, [(5, 1, 10.0)], ENTRY_SCHEMA)
    write_rows(vector, [(5, 100.0)], VECTOR_SCHEMA)
    os.mkdir(edits)
    write_rows(f"{edits}/0.parquet", [make_edit(1, 0, 5, 4.0, 0)], EDIT_SCHEMA)
    text_dirs = [
        os.path.dirname(write_lines(tmp_path / name / "0.txt", "0,0,1"))
        for name in "mn"
    ]
    site.land(update(1, "M", 0, 5, 2.0), update(2, "N", 5, 0, 3.0))

    def run_cli(command, *inputs, options=()):
        assert (
            cli.main([command, *inputs, f"{site.store}/{command}", *options], spark)
            == 0
        )
        return f"{site.store}/{command}"

    assert (
        TextCellAggregator(spark, run_cli("follow-text", *text_dirs)).read().count()
        == 2
    )
    assert (
        IncrementalProduct(spark, run_cli("follow-both", site.inbox)).read().first().v
        == 6
    )
    assert (
        IncrementalProduct(spark, run_cli("follow-left", site.inbox, right))
        .read()
        .first()
        .v
        == 20
    )
    product = MutableProduct(
        spark, run_cli("follow-edits", edits, right), matrix(spark, "5,1,10")
    )
    assert product.read().first().v == 40
    scores_path = run_cli("daily-scores", site.inbox, vector)
    assert (
        DailyScores(spark, scores_path, spark.read.parquet(vector)).read().first().v
        == 200
    )
    alerts_path = run_cli("fanout-alerts", site.inbox, options=["--threshold", "1"])
    assert FanoutAlerts(spark, alerts_path).read().first().k == 5
