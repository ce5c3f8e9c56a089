"""Multiply two matrices stored as text and write the result as sorted, tab-separated text.

The job has two stages that can also run separately. The first writes the unaggregated terms, and
the second sums them. A stage is complete when its folder contains Spark's success marker.

By default, an existing terms or output path is an error. With ``resume``, completed stages are
skipped and incomplete ones are rerun after their partial output is moved aside; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, count, xxhash64

from warpweft.operators.entries import sum_cells
from warpweft.operators.product import multiply_sorted, product_terms
from warpweft.plans.lineage import MaterializedFrame
from warpweft.plans.ordering import sort_for_write
from warpweft.plans.sizes import is_broadcastable, partitions_for_entries
from warpweft.plans.skew import HotKeys
from warpweft.sources.folders import Folder
from warpweft.sources.terms import read_terms, write_terms
from warpweft.sources.text import read_matrix, write_matrix

RESULT_SEPARATOR = "\t"


class TextOperand(NamedTuple):
    """A file, folder or glob of delimited entries. Plain paths are read as comma-separated."""

    path: str
    separator: str = ","


def multiply_files(
    spark: SparkSession,
    left: TextOperand | str,
    right: TextOperand | str,
    terms_path: str | None,
    output_path: str,
    resume: bool = False,
) -> None:
    """Write ``left × right`` to ``output_path`` and its intermediate terms to ``terms_path``.

    If ``terms_path`` is None, the terms are aggregated directly, avoiding the intermediate write.
    """
    target_paths = [output_path] if terms_path is None else [terms_path, output_path]
    _validate_output_paths(spark, [left, right], target_paths, resume)
    if Folder(spark, output_path).is_finished():
        return
    if terms_path is None:
        with _validated_operands(spark, left, right) as operands:
            _write_result(multiply_sorted(*operands), output_path, resume)
    else:
        store_terms(spark, left, right, terms_path, resume)
        sum_terms(spark, terms_path, output_path, resume)


def store_terms(
    spark: SparkSession,
    left: TextOperand | str,
    right: TextOperand | str,
    terms_path: str,
    resume: bool = False,
) -> None:
    """Run the first stage: write every term of ``left × right``."""
    _validate_output_paths(spark, [left, right], [terms_path], resume)
    terms_folder = Folder(spark, terms_path)
    if terms_folder.is_finished():
        return
    with _validated_operands(spark, left, right) as operands:
        if resume:
            terms_folder.set_aside()
        write_terms(product_terms(*operands), terms_path)


def sum_terms(
    spark: SparkSession, terms_path: str, output_path: str, resume: bool = False
) -> None:
    """Run the second stage: sum the fully written terms by cell and write the sorted result."""
    _validate_output_paths(spark, [terms_path], [output_path], resume)
    if not Folder(spark, output_path).is_finished():
        _write_result(
            _sum_and_sort_terms(read_terms(spark, terms_path)), output_path, resume
        )


def multiply_file_chain(
    spark: SparkSession,
    operands: Sequence[TextOperand | str],
    output_paths: Sequence[str],
    resume: bool = False,
) -> None:
    """Multiply from left to right, reading each written result as the next left operand."""
    if len(output_paths) != len(operands) - 1:
        raise ValueError(
            "a chain needs one output path for each operand after the first"
        )
    _validate_output_paths(spark, operands, output_paths, resume)
    left = operands[0]
    for right, output_path in zip(operands[1:], output_paths):
        multiply_files(spark, left, right, None, output_path, resume)
        left = TextOperand(output_path, RESULT_SEPARATOR)


def _as_operand(operand: TextOperand | str) -> TextOperand:
    return operand if isinstance(operand, TextOperand) else TextOperand(operand)


def _validate_output_paths(
    spark: SparkSession,
    inputs: Sequence[TextOperand | str],
    paths: Sequence[str],
    resume: bool,
) -> None:
    """Fail fast on paths that would later break the job or corrupt its inputs."""
    input_paths = [_as_operand(operand).path for operand in inputs]
    if not all([*input_paths, *paths]):
        raise ValueError("a path is missing")
    sources = [Folder(spark, path) for path in input_paths]
    targets = [Folder(spark, path) for path in paths]
    for target, other in [*permutations(targets, 2), *product(targets, sources)]:
        if target.contains(other) or other.contains(target):
            raise ValueError(f"{target.path} and {other.path} overlap")
    for target in targets:
        if resume:
            target.require_resumable()
        else:
            target.require_absent()


@contextmanager
def _validated_operands(
    spark: SparkSession, left: TextOperand | str, right: TextOperand | str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Eagerly parse and materialize both operands.

    A lazy read would reparse the text on every pass, and would miss malformed lines whenever
    Spark can determine that the other operand is empty.
    """
    left_entries, right_entries = (
        read_matrix(spark, *_as_operand(o)) for o in (left, right)
    )
    with MaterializedFrame(left_entries) as stored_left, MaterializedFrame(
        right_entries
    ) as stored_right:
        yield stored_left.frame, stored_right.frame


def _sum_and_sort_terms(terms: DataFrame) -> DataFrame:
    """Sum the terms by cell and sort the result globally.

    When aggregation barely reduces the row count, one range shuffle serves both the sum and sort.
    """
    key_columns = ["i", "j"]
    if not is_broadcastable(terms):
        counts = terms.agg(count("*"), approx_count_distinct(xxhash64(*key_columns)))
        n_terms, n_cells = counts.first()
        if n_terms < 2 * n_cells and HotKeys.of(terms, key_columns).pieces is None:
            n_partitions = partitions_for_entries(terms.sparkSession, n_terms)
            partitioned_terms = terms.repartitionByRange(n_partitions, *key_columns)
            return sum_cells(partitioned_terms).sortWithinPartitions(*key_columns)
    return sort_for_write(sum_cells(terms), key_columns)


def _write_result(sorted_cells: DataFrame, output_path: str, resume: bool) -> None:
    if resume:
        Folder(sorted_cells.sparkSession, output_path).set_aside()
    write_matrix(sorted_cells, output_path, RESULT_SEPARATOR)
