"""Fixtures for the shared Spark session, both join strategies and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import QueryResult, configured
from warpweft.catalog import Query
from warpweft.session import build_session

pytest.register_assert_rewrite("tests.brute_force")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session tuned for many small queries. Failed tasks are retried once."""
    session = build_session(
        {
            "spark.master": "local[8,2]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "5000",
            "spark.ui.retainedStages": "10000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def shuffled(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate cluster-scale inputs."""
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with each join strategy."""
    if request.param == "shuffled":
        request.getfixturevalue("shuffled")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session", autouse=True)
def query_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    sample_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[pytest.Item, Future[QueryResult]]]:
    """Run each selected test's ``query`` on its ``tables`` in a background thread pool.

    Small queries are dominated by single-threaded planning, so several can run concurrently with
    the other tests. ``tables`` is a dataset name or a mapping of table names to rows. The edge-case
    dataset (``odd``) runs with automatic broadcast joins disabled to exercise cluster-scale plans.
    """
    default_session = spark.newSession()
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def write_temp_tables(rows: dict[str, list[tuple]]) -> str:
        return write_tables(tmp_path_factory.mktemp("tables"), rows)

    datasets = {
        "sample": (default_session, sample_dir),
        "odd": (no_broadcast_session, write_temp_tables(make_edge_case_tables())),
        "empty": (default_session, write_temp_tables({})),
    }

    def run_query(query: Query, session: SparkSession, data_dir: str) -> QueryResult:
        result = query(session, data_dir)
        return QueryResult(result, result.toArrow(), data_dir)

    def submit_query(
        query: Query, tables: str | dict[str, list[tuple]]
    ) -> Future[QueryResult]:
        args = (
            datasets[tables]
            if isinstance(tables, str)
            else (default_session, write_temp_tables(tables))
        )
        return pool.submit(run_query, query, *args)

    pool = ThreadPoolExecutor(5)
    tests = [test for test in request.session.items if "outcome" in test.fixturenames]
    yield {test: submit_query(**test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(
    request: pytest.FixtureRequest, query_runs: dict, query: Query, tables
) -> QueryResult:
    """Return the query result for a test parametrized with ``query`` and ``tables``."""
    return query_runs[request.node].result()
