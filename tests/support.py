"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import ENTRY_SCHEMA, SCHEMAS, get_table_path


class QueryResult(NamedTuple):
    """The result of running a query on the tables in ``data_dir``."""

    frame: DataFrame
    table: pa.Table
    data_dir: str


def matrix(spark: SparkSession, entries: str | Iterable[tuple]) -> DataFrame:
    """Build a matrix DataFrame from tuples, or from text such as ``"0,0,1 0,1,2.5"``."""
    if isinstance(entries, str):
        entries = [entry.split(",") for entry in entries.split()]
    return literal_frame(
        spark, [(int(i), int(j), float(v)) for i, j, v in entries], ENTRY_SCHEMA
    )


def from_numpy(spark: SparkSession, values: np.ndarray) -> DataFrame:
    """Return the non-zero cells of a NumPy matrix as a DataFrame."""
    return matrix(spark, [(i, j, values[i, j]) for i, j in zip(*np.nonzero(values))])


def to_numpy(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    values = np.zeros(shape)
    for i, j, v in cells.select("i", "j", "v").collect():
        values[i, j] += v
    return values


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def write_lines(path: Path, entries: str) -> str:
    """Write a text file with one line per whitespace-separated token in ``entries``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in entries.split()))
    return str(path)


def read_part_files(folder: Path | str) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(folder).glob("part-*"))
    ).decode()


def fingerprint(folder: Path | str) -> dict[Path, int]:
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the records read from files by the Spark jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _get_stage_metrics(spark, action))


def collect_with_io_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Return the rows of ``build_df()`` and the total bytes shuffled, spilled and written to compute them."""
    collected_rows = []
    stages = _get_stage_metrics(spark, lambda: collected_rows.extend(rows(build_df())))
    io_bytes = (
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )
    return collected_rows, sum(io_bytes)


def _get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
        )
    return connection


def assert_matches_sql(result: QueryResult, sql: str) -> None:
    """Assert that ``result`` matches the rows of ``sql`` in any order: doubles to nine digits, all else exactly."""
    found = result.table
    expected = open_tables(result.data_dir).sql(sql).to_arrow_table()
    assert found.column_names == expected.column_names, found.column_names
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _is_close(
            found_row, expected_row
        ), f"{found_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        table.select([field.name for field in fields_floats_last]).to_pylist(),
        key=_sort_key,
    )


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (0, 0) if value is None else (1, value)


def _is_close(found, expected) -> bool:
    if isinstance(found, dict):
        return all(_is_close(found[name], expected[name]) for name in expected)
    if isinstance(found, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and expected is not None:
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
