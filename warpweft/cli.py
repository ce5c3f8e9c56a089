"""Command-line interface for file and table jobs, streaming jobs and table queries."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from warpweft.catalog import QUERIES
from warpweft.jobs import files, ingest, tables
from warpweft.jobs.appends import IncrementalProduct
from warpweft.jobs.edits import MutableProduct
from warpweft.operators.entries import assemble, assemble_vector, drop_null_entries
from warpweft.plans.lineage import NotConvergedError, materialize
from warpweft.session import build_session
from warpweft.sources.folders import Folder, writer_with_success_marker
from warpweft.sources.tables import LEFT, RIGHT, VECTOR_SCHEMA, read_entries
from warpweft.sources.terms import IncompleteStoreError
from warpweft.sources.text import read_lines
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

_ARGUMENT_HELP = {
    "left": "the left matrix M: a file, folder or glob",
    "right": "the right matrix N: a file, folder or glob",
    "matrix": "a text matrix: a file, folder or glob",
    "vector": "a Parquet table of vector entries",
    "terms": "the folder of unsummed terms",
    "output": "the folder for the result; it must not exist",
    "quarantine": "the folder for rejected input; it must not exist",
    "inbox": "the folder in which the log's Parquet files land",
    "store": "the folder for the job's tables and progress; the same on every start",
    "name": "a query's name, as shown by the command 'list'",
    "data": "the folder of input tables",
}
_EXPECTED_ERRORS = (
    OSError,
    ValueError,
    IncompleteStoreError,
    NotConvergedError,
    PySparkException,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure.

    Invalid arguments exit the process with code 2 before Spark is started.
    """
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        _list_queries()
        return 0
    try:
        options.run(spark or build_session(), options)
    except _EXPECTED_ERRORS as error:
        print(f"warpweft: {error}", file=sys.stderr)
        return 1
    return 0


def _multiply(spark: SparkSession, options: argparse.Namespace) -> None:
    """Multiply two text matrices, store the terms and write sorted tab-separated text."""
    files.multiply_files(
        spark, *_build_operands(options), options.terms, options.output, options.resume
    )


def _multiply_direct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Multiply two text matrices without storing the terms."""
    files.multiply_files(
        spark, *_build_operands(options), None, options.output, options.resume
    )


def _store_terms(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the unsummed terms of the product of two text matrices."""
    files.store_terms(spark, *_build_operands(options), options.terms, options.resume)


def _sum_terms(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sum stored terms and write sorted tab-separated text."""
    files.sum_terms(spark, options.terms, options.output, options.resume)


def _multiply_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Multiply two Parquet tables of entries and write the product as Parquet."""
    tables.multiply_tables(
        spark, options.left, options.right, options.output, options.quarantine
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load two text matrices into a typed table and quarantine malformed lines."""
    paths = {LEFT: options.left, RIGHT: options.right}
    ingest.ingest_operands(spark, paths, options.output, options.quarantine)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a report of a text matrix's malformed lines, and fail if there are any."""
    report = ingest.find_malformed_lines(
        read_lines(spark, options.matrix), options.separator
    )
    writer_with_success_marker(report).parquet(options.output)
    if n_malformed := spark.read.parquet(options.output).count():
        raise ValueError(f"{n_malformed} malformed lines, listed in {options.output}")


def _stream_text(spark: SparkSession, options: argparse.Namespace) -> None:
    """Assemble both operands from text files as they arrive in their input directories."""
    line_streams = {
        LEFT: read_line_stream(spark, options.left),
        RIGHT: read_line_stream(spark, options.right),
    }
    await_queries(
        TextCellAggregator(spark, options.store).start(
            line_streams, _build_schedule(options)
        )
    )


def _stream_both(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a product as entries of both operands arrive."""
    product = IncrementalProduct(spark, options.store)
    await_queries(
        start_append_queries(
            product, read_update_stream(spark, options.inbox), _build_schedule(options)
        )
    )


def _stream_left(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally multiply a stream of left entries by a static Parquet table."""
    right = drop_null_entries(read_entries(spark, options.right))
    product = IncrementalProduct(spark, options.store, right=right, growing=[LEFT])
    await_queries(
        start_append_queries(
            product, read_update_stream(spark, options.inbox), _build_schedule(options)
        )
    )


def _stream_edits(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain a product with a static Parquet table as left cells are upserted and deleted."""
    right = materialize(assemble(read_entries(spark, options.right)))
    product = MutableProduct(spark, options.store, right)
    await_queries(
        start_edit_queries(
            product, read_edit_stream(spark, options.inbox), _build_schedule(options)
        )
    )


def _daily_scores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each day's incoming left entries against a static vector."""
    vector = materialize(
        assemble_vector(spark.read.schema(VECTOR_SCHEMA).parquet(options.vector))
    )
    job = DailyScores(spark, options.store, vector)
    await_queries(
        job.start(read_update_stream(spark, options.inbox), _build_schedule(options))
    )


def _fanout_alerts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record an alert for each shared index where incoming entries cause high join fan-out."""
    job = FanoutAlerts(spark, options.store, options.threshold)
    await_queries(
        job.start(read_update_stream(spark, options.inbox), _build_schedule(options))
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a directory of tables and write its result as Parquet."""
    if options.name not in QUERIES:
        raise ValueError(f"there is no query named {options.name}")
    Folder(spark, options.output).require_absent()
    writer_with_success_marker(QUERIES[options.name](spark, options.data)).parquet(
        options.output
    )


def _list_queries() -> None:
    """List every query with its description."""
    print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))


def _build_operands(
    options: argparse.Namespace,
) -> tuple[files.TextOperand, files.TextOperand]:
    return (
        files.TextOperand(options.left, options.left_separator),
        files.TextOperand(options.right, options.right_separator),
    )


def _build_schedule(options: argparse.Namespace) -> StreamConfig:
    return StreamConfig(f"{options.store}/progress", options.interval)


def _parse_separator(text: str) -> str:
    return "\t" if text == "tab" else text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "warpweft", description="Sparse matrix products on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    text_product_parsers = [
        add_command("multiply", _multiply, "left", "right", "terms", "output"),
        add_command("multiply-direct", _multiply_direct, "left", "right", "output"),
        add_command("store-terms", _store_terms, "left", "right", "terms"),
    ]
    sum_terms_parser = add_command("sum-terms", _sum_terms, "terms", "output")
    add_command(
        "multiply-tables", _multiply_tables, "left", "right", "output", "quarantine"
    )
    add_command("ingest", _ingest, "left", "right", "output", "quarantine")
    check_parser = add_command("check", _check, "matrix", "output")
    stream_parsers = [
        add_command("follow-text", _stream_text, "left", "right", "store"),
        add_command("follow-both", _stream_both, "inbox", "store"),
        add_command("follow-left", _stream_left, "inbox", "right", "store"),
        add_command("follow-edits", _stream_edits, "inbox", "right", "store"),
        add_command("daily-scores", _daily_scores, "inbox", "vector", "store"),
    ]
    alerts_parser = add_command("fanout-alerts", _fanout_alerts, "inbox", "store")
    add_command("query", _run_query, "name", "data", "output")
    add_command("list", _list_queries)

    separator_kwargs = {
        "type": _parse_separator,
        "default": ",",
        "help": "between fields; 'tab' for a tab",
    }
    check_parser.add_argument("--separator", **separator_kwargs)
    for text_product_parser in text_product_parsers:
        text_product_parser.add_argument("--left-separator", **separator_kwargs)
        text_product_parser.add_argument("--right-separator", **separator_kwargs)
    for stage_parser in [*text_product_parsers, sum_terms_parser]:
        stage_parser.add_argument(
            "--resume", action="store_true", help="continue a stopped run"
        )
    for stream_parser in [*stream_parsers, alerts_parser]:
        stream_parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and end"
        )
    alerts_parser.add_argument(
        "--threshold", type=int, default=25, help="terms of one index"
    )
    return parser
