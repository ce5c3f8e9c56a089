"""Run one training-data query on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from warpweft.catalog import discover_queries
from warpweft.llm import queries
from warpweft.session import build_session
from warpweft.sources.folders import Folder, writer_with_success_marker


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="python -m warpweft.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="the folder for the result; it must not exist")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    Folder(spark, args.output).require_absent()
    writer_with_success_marker(queries_by_name[args.query](spark, args.tables)).parquet(
        args.output
    )


if __name__ == "__main__":
    main()
