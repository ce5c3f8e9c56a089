"""Tests for the file and table jobs and their CLI. All malformed input is synthetic."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

import warpweft
from tests.cases import PRODUCTS
from tests.odd_tables import MALFORMED_LINES, WELL_FORMED_LINES, write_rows
from tests.support import fingerprint, rows, write_lines, read_part_files
from warpweft import cli
from warpweft.catalog import QUERIES
from warpweft.jobs.batches import multiply_runs
from warpweft.jobs.files import (
    multiply_file_chain,
    multiply_files,
    store_terms,
    sum_terms,
)
from warpweft.jobs.ingest import read_ingested
from warpweft.plans.sizes import literal_frame
from warpweft.sources.tables import ENTRY_SCHEMA
from warpweft.sources.terms import IncompleteStoreError, read_terms
from warpweft.streaming.assembly import TextCellAggregator


def format_expected_output(entries: str) -> str:
    return "".join(f"{line}\n" for line in entries.split()).replace(",", "\t")


def set_up_job_files(folder: Path, case: str) -> SimpleNamespace:
    left, right, expected = PRODUCTS[case]
    job = SimpleNamespace(
        left=write_lines(folder / "m.txt", left),
        right=write_lines(folder / "n.txt", right),
        terms=str(folder / "terms"),
        output=str(folder / "output"),
        expected=format_expected_output(expected),
    )
    job.paths = [job.left, job.right, job.terms, job.output]
    return job


@pytest.fixture
def job(tmp_path):
    return set_up_job_files(tmp_path, "dense")


def write_uncommitted_terms(path: str) -> None:
    Path(path, "_temporary").mkdir(parents=True)
    write_rows(Path(path, "part-00000.parquet"), [(0, 0, 5.0)], ENTRY_SCHEMA)


@pytest.mark.parametrize("case", PRODUCTS)
def test_output_matches_expected_bytes(spark, tmp_path, case):
    job = set_up_job_files(tmp_path, case)
    multiply_files(spark, *job.paths)
    assert read_part_files(job.output) == job.expected


def test_stages_run_separately_without_modifying_stored_terms(spark, either_plan, job):
    assert cli.main(["store-terms", job.left, job.right, job.terms], spark) == 0
    mtimes_before = fingerprint(job.terms)
    assert cli.main(["sum-terms", job.terms, job.output], spark) == 0
    assert read_part_files(job.output) == job.expected
    assert (
        fingerprint(job.terms) == mtimes_before
        and read_terms(spark, job.terms).count() == 8
    )


@pytest.mark.parametrize(
    "places", [("a.txt", "sub/b.txt"), ("2025/01/a.txt", "value=1/b.txt")]
)
def test_commands_read_input_directories_recursively(spark, tmp_path, places):
    for relative_path, lines in zip(places, ("0,0,2", "1,0,3")):
        write_lines(tmp_path / "m" / relative_path, lines)
    left = str(tmp_path / "m")
    right = write_lines(tmp_path / "n" / "n.txt", "0,0,5")
    terms, output, table, quarantine, store, report = (
        str(tmp_path / name) for name in "abcdef"
    )
    assert cli.main(["multiply", left, right, terms, output], spark) == 0
    assert read_part_files(output) == format_expected_output("0,0,10.0 1,0,15.0")
    assert cli.main(["ingest", left, right, table, quarantine], spark) == 0
    assert cli.main(["follow-text", left, str(tmp_path / "n"), store], spark) == 0
    assert (
        read_ingested(spark, table).count()
        == TextCellAggregator(spark, store).read().count()
        == 3
    )
    write_lines(tmp_path / "m" / "deep" / "er" / "c.txt", "oops")
    assert cli.main(["check", left, report], spark) == 1


@pytest.mark.parametrize("existing", ["terms", "output"])
def test_rejects_existing_target_before_writing(spark, tmp_path, job, existing):
    (tmp_path / existing).mkdir()
    mtimes_before = fingerprint(tmp_path)
    with pytest.raises(FileExistsError):
        multiply_files(spark, *job.paths)
    assert fingerprint(tmp_path) == mtimes_before


def test_rejects_overlapping_paths(spark, tmp_path, job):
    with pytest.raises(ValueError, match="overlap"):
        multiply_files(spark, job.left, job.right, job.terms, f"{job.terms}/inside")
    with pytest.raises(ValueError, match="overlap"):
        multiply_files(spark, job.left, job.right, None, str(tmp_path), resume=True)


def test_malformed_line_fails_job_even_if_other_operand_is_empty(spark, job):
    write_lines(Path(job.left), "0,0,2 1,9,oops")
    write_lines(Path(job.right), "")
    with pytest.raises(PySparkException, match="1,9,oops"):
        multiply_files(spark, *job.paths)
    assert not Path(job.terms).exists() and not Path(job.output).exists()


def test_sum_terms_rejects_uncommitted_terms(spark, job):
    write_uncommitted_terms(job.terms)
    with pytest.raises(IncompleteStoreError):
        sum_terms(spark, job.terms, job.output)
    assert not Path(job.output).exists()


def test_resume_backs_up_and_recomputes_uncommitted_terms(spark, tmp_path, job):
    write_uncommitted_terms(job.terms)
    multiply_files(spark, *job.paths, resume=True)
    assert read_part_files(job.output) == job.expected
    assert len(list(tmp_path.glob("terms.unfinished-*/part-00000.parquet"))) == 1


def test_resume_reuses_committed_terms_and_replaces_partial_output(
    spark, tmp_path, job
):
    store_terms(spark, job.left, job.right, job.terms)
    write_lines(Path(job.left), "no longer a matrix")
    write_lines(Path(job.output, "part-00000.txt"), "0")
    multiply_files(spark, *job.paths, resume=True)
    assert read_part_files(job.output) == job.expected

    mtimes_before = fingerprint(tmp_path)
    assert cli.main(["multiply", *job.paths, "--resume"], spark) == 0
    assert fingerprint(tmp_path) == mtimes_before


def test_resume_rejects_output_directory_with_unrelated_files(spark, job):
    write_lines(Path(job.output, "notes.txt"), "keep")
    with pytest.raises(FileExistsError):
        multiply_files(spark, *job.paths, resume=True)
    assert Path(job.output, "notes.txt").exists() and not Path(job.terms).exists()


def test_output_can_be_reused_as_left_operand(spark, tmp_path, job):
    second_output = str(tmp_path / "second")
    assert cli.main(["multiply-direct", job.left, job.right, job.output], spark) == 0
    second_args = [
        "multiply-direct",
        job.output,
        job.right,
        second_output,
        "--left-separator",
        "tab",
    ]
    assert cli.main(second_args, spark) == 0
    assert read_part_files(second_output) == format_expected_output(
        "0,0,249.0 0,1,290.0 1,0,565.0 1,1,658.0"
    )


def test_chain_stops_at_first_failure(spark, tmp_path, job):
    write_lines(Path(job.left), "0,0")
    outputs = [job.output, str(tmp_path / "second")]
    with pytest.raises(PySparkException, match="too_few_fields"):
        multiply_file_chain(spark, [job.left, job.right, job.right], outputs)
    assert not any(Path(output).exists() for output in outputs)


def test_cli_subprocess_exit_codes(job):
    def run_cli(*args):
        command = [sys.executable, "-m", "warpweft", "multiply", *args]
        root = Path(warpweft.__file__).parent.parent
        return subprocess.run(
            command, cwd=root, capture_output=True, timeout=300
        ).returncode

    assert run_cli(*job.paths[:3]) == 2
    assert run_cli(*job.paths) == 0
    assert read_part_files(job.output) == job.expected


@pytest.mark.parametrize("left", ["0,0,oops", None])
def test_failure_returns_exit_code_1_and_prints_error(spark, job, capsys, left):
    path = write_lines(Path(job.left), left) if left else f"{job.left}.missing"
    assert cli.main(["multiply", path, *job.paths[1:]], spark) == 1
    assert "m.txt" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, sample_dir, job, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert cli.main(["query", "no_such_query", sample_dir, job.output], spark) == 1
    assert cli.main(["query", "matrix_profile", sample_dir, job.output], spark) == 0
    assert spark.read.parquet(job.output).count() == 4


def test_every_line_is_either_loaded_or_quarantined_unchanged(spark, tmp_path, job):
    Path(job.left).write_text(
        "\r\n".join(MALFORMED_LINES + WELL_FORMED_LINES), encoding="utf-8"
    )
    quarantine = str(tmp_path / "quarantine")
    report = str(tmp_path / "report")
    assert cli.main(["ingest", job.left, job.right, job.output, quarantine], spark) == 0
    loaded_counts = read_ingested(spark, job.output).groupBy("operand").count()
    assert rows(loaded_counts) == [("M", len(WELL_FORMED_LINES)), ("N", 4)]
    assert Path(job.output, "operand=M").is_dir()
    rejected = spark.read.parquet(quarantine).select("operand", "line_text")
    assert rows(rejected) == sorted(("M", line) for line in MALFORMED_LINES)

    assert cli.main(["check", job.left, report], spark) == 1
    assert spark.read.parquet(report).count() == len(MALFORMED_LINES)
    assert cli.main(["check", job.right, f"{report}-right"], spark) == 0


def test_multiply_tables_quarantines_nulls_and_rejects_existing_output(spark, tmp_path):
    left, right, product, quarantine = paths = [str(tmp_path / name) for name in "mnpq"]
    write_rows(left, [(0, 0, 2.0), (None, 0, 1.0)], ENTRY_SCHEMA)
    write_rows(right, [(0, 1, 3.0), (0, 1, None)], ENTRY_SCHEMA)
    assert cli.main(["multiply-tables", *paths], spark) == 0
    assert rows(spark.read.parquet(product)) == [(0, 1, 6.0)]
    assert rows(spark.read.parquet(quarantine)) == [
        ("M", None, 0, 1.0),
        ("N", 0, 1, None),
    ]
    assert (
        cli.main(["multiply-tables", left, right, product, f"{quarantine}2"], spark)
        == 1
    )


def test_failed_runs_are_reported_without_affecting_valid_runs(spark, tmp_path):
    valid_rows = [(1, "M", "0,0,2"), (1, "N", "0,0,3")]
    invalid_rows = [(2, "M", "0,0,2\nx"), (2, "N", "0,0,3"), (3, "M", "")]
    files = literal_frame(
        spark,
        valid_rows + invalid_rows,
        "run_id long, operand string, file_text string",
    )
    cells_path = str(tmp_path / "cells")
    failures_path = str(tmp_path / "failures")
    multiply_runs(files, cells_path, failures_path)
    assert rows(spark.read.parquet(cells_path)) == [(1, 0, 0, 6.0)]
    assert rows(spark.read.parquet(failures_path)) == [
        (2, "malformed"),
        (3, "missing_input"),
    ]
