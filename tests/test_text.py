"""The line grammar, the number format and the text reader and writer.

The malformed lines are made up for these tests.
"""

from __future__ import annotations

import gzip
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.odd_tables import MALFORMED_LINES, WELL_FORMED_LINES
from tests.support import configured, matrix, rows, write_lines, read_part_files
from warpweft import multiply, read_matrix, write_matrix
from warpweft.functions.lines import format_value, parse_lines, split_lines
from warpweft.plans.sizes import literal_frame
from warpweft.sources.text import read_in_file_order


def collect_parsed_lines(spark, lines, separator=","):
    df = literal_frame(spark, [(line,) for line in lines], "line_text string")
    return parse_lines(df, separator).collect()


def test_well_formed_lines_match_python_parsing(spark):
    for row in collect_parsed_lines(spark, WELL_FORMED_LINES):
        i, j, v = row.line_text.split(",")[:3]
        assert (row.i, row.j, repr(row.v), row.reason) == (
            int(i),
            int(j),
            repr(float(v)),
            None,
        )


def test_every_malformed_line_has_rejection_reason(spark):
    assert all(row.reason for row in collect_parsed_lines(spark, MALFORMED_LINES))


def test_rejection_reason_reports_first_parse_error(spark):
    reasons = {
        "": "empty",
        "x,y": "too_few_fields",
        ",,": "bad_row_index",
        "9223372036854775808,y,z": "bad_row_index",
        "1,2.0,z": "bad_column_index",
        "1,2,3\n": "bad_value",
        "1,2,3,note\rmore": "bad_value",
    }
    assert {
        row.line_text: row.reason for row in collect_parsed_lines(spark, reasons)
    } == reasons


@pytest.mark.parametrize("separator", ["\t", "|", "::"])
def test_separator_is_treated_as_literal_not_regex(spark, separator):
    (row,) = collect_parsed_lines(spark, [separator.join(["1", "2", "3.5"])], separator)
    assert (row.i, row.j, row.v) == (1, 2, 3.5)


def test_split_lines_handles_all_line_endings(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r": ["a", ""],
    }
    df = literal_frame(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", split_lines(col("text"))).collect()) == expected


def test_format_value_uses_shortest_round_trip_representation(spark):
    values = (
        np.random.default_rng(0)
        .integers(0, 2**64, 3000, dtype=np.uint64)
        .view(np.float64)
    )
    short_decimals = (
        np.rint(10 ** np.random.default_rng(1).uniform(0, 13.1, 30_000)) / 1e6
    )
    values = [
        2e23,
        1e23,
        *values[np.isfinite(values)].tolist(),
        *short_decimals.tolist(),
    ]
    values += [2.0**exponent for exponent in range(-50, 30)]
    df = literal_frame(spark, [(value,) for value in values], "v double")
    for value, text in df.select("v", format_value(col("v"))).collect():
        assert Decimal(text) == Decimal(repr(value))
        assert ("E" in text) != (0.001 <= abs(value) < 1e7)


def test_write_matrix_produces_exact_text_and_round_trips(spark, tmp_path):
    entries = matrix(
        spark, "-1,8589934592,19 2,3,-0.0 4,5,2.5e-4 6,7,NaN 8,9,-Infinity"
    )
    path = str(tmp_path / "out")
    write_matrix(entries, path)
    assert read_part_files(path) == (
        "-1\t8589934592\t19.0\n2\t3\t-0.0\n4\t5\t2.5E-4\n6\t7\tNaN\n8\t9\t-Infinity\n"
    )
    assert repr(rows(read_matrix(spark, path, "\t"))) == repr(rows(entries))
    with pytest.raises(FileExistsError):
        write_matrix(entries, path)


def test_read_matrix_accepts_file_directory_and_glob(spark, tmp_path):
    file_path = write_lines(tmp_path / "a.txt", "0,0,1")
    write_lines(tmp_path / "b.txt", "1,1,2")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"2,2,3\r\n"))
    paths = (file_path, f"{tmp_path}/*.txt", str(tmp_path))
    assert [read_matrix(spark, path).count() for path in paths] == [1, 2, 3]


def test_byte_order_mark_is_allowed_only_at_start_of_file(spark, tmp_path):
    df = read_matrix(spark, write_lines(tmp_path / "first.txt", "\ufeff0,0,1 1,1,2"))
    assert rows(df) == [(0, 0, 1.0), (1, 1, 2.0)]
    with pytest.raises(PySparkException, match="bad_row_index"):
        read_matrix(
            spark, write_lines(tmp_path / "second.txt", "1,1,2 \ufeff0,0,1")
        ).collect()


@pytest.mark.parametrize("line", ["9,9,oops", "oops,9,1", "9,oops,1"])
def test_multiply_raises_on_malformed_line_even_if_unmatched(
    spark, either_plan, tmp_path, line
):
    malformed_df = read_matrix(
        spark, write_lines(tmp_path / "bad.txt", f"0,0,2 {line}")
    )
    valid_df = matrix(spark, "0,0,3")
    for operands in ((malformed_df, valid_df), (valid_df, malformed_df)):
        with pytest.raises(
            PySparkException, match=f"malformed line .* in .*bad.txt: {line}"
        ):
            multiply(*operands).collect()


def test_line_positions_are_consecutive_across_splits_and_files(spark, tmp_path):
    for file_index, lines in enumerate(
        [range(1, 40), range(0), range(40, 900), range(900, 1000)]
    ):
        write_lines(
            tmp_path / f"part-{file_index}", " ".join(f"{line},0,1" for line in lines)
        )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        actual = rows(read_in_file_order(spark, str(tmp_path), ",").select("pos", "i"))
    assert actual == [(line, line) for line in range(1, 1000)]
