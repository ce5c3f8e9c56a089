"""Parsing and formatting of matrix entries as ``i,j,v`` text. Extra trailing fields are ignored."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    inline,
    lit,
    reflect,
    regexp_replace,
    rint,
    size,
    split,
    struct,
    when,
)

# Patterns for the three fields. Whitespace and quotes are not allowed.
INDEX_PATTERN = r"[+-]?[0-9]+"
VALUE_PATTERN = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"

# Before Java 19 a cast prints extra digits, such as 1.9999999999999998E23 for 2.0E23. Jackson,
# which ships with Spark, prints the same notation with the fewest digits on every JVM.
_SHORTEST_DOUBLE_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"


def parse_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse the ``line_text`` column, adding ``i``, ``j``, ``v`` and ``reason`` columns.

    ``reason`` holds the first validation error, or null for a well-formed line.
    """
    if not separator:
        raise ValueError("the separator must not be empty")

    def parse_field(index: int, pattern: str, data_type: str) -> Column:
        text = get("_fields", index)
        return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

    line = col("line_text")
    is_single_line = ~line.contains("\n") & ~line.contains("\r")
    parsed = struct(
        size("_fields").alias("_n_fields"),
        parse_field(0, INDEX_PATTERN, "long").alias("i"),
        parse_field(1, INDEX_PATTERN, "long").alias("j"),
        when(is_single_line, parse_field(2, VALUE_PATTERN, "double")).alias("v"),
    )
    reason = (
        when(line == "", "empty")
        .when(col("_n_fields") < 3, "too_few_fields")
        .when(col("i").isNull(), "bad_row_index")
        .when(col("j").isNull(), "bad_column_index")
        .when(col("v").isNull(), "bad_value")
    )
    # The generator blocks predicate pushdown, so each line is parsed once instead of once per use.
    return (
        lines.withColumn("_fields", split(line, re.escape(separator), 4))
        .select(*lines.columns, inline(array(parsed)))
        .select(*lines.columns, "i", "j", "v", reason.alias("reason"))
    )


def is_well_formed() -> Column:
    """Return a predicate matching the rows that :func:`parse_lines` parsed successfully."""
    return col("reason").isNull()


def split_lines(text: Column) -> Column:
    """Split file contents on LF, CRLF or CR. The trailing line terminator is optional."""
    body = regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return when(text != "", split(body, r"\r\n|\n|\r")).otherwise(array())


def format_value(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. ``19.0``, ``1.0E7`` or ``NaN``."""
    # A cast is correct for numbers with few digits, and much faster than a reflection call.
    has_few_digits = (F.abs(value) < 1e7) & (rint(value * 1e6) / 1e6 == value)
    formatted = reflect(
        lit(_SHORTEST_DOUBLE_PRINTER), lit("toString"), value, lit(True)
    )
    return when(has_few_digits, value.cast("string")).otherwise(formatted)


def format_entry(separator: str) -> Column:
    """Format the ``i``, ``j`` and ``v`` columns as a delimited line."""
    return concat_ws(separator, "i", "j", format_value(col("v")))
