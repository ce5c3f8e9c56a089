"""Queries that write tables from a data directory to each sink and read the output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warpweft.functions.lines import is_well_formed, parse_lines
from warpweft.operators.queries import PARTIAL_PRODUCTS_SQL, partial_products
from warpweft.plans.lineage import new_checkpoint_path
from warpweft.sources.tables import LEFT, read_table
from warpweft.sources.terms import read_terms, write_terms
from warpweft.sources.text import read_lines, write_matrix
from warpweft.statements import parsed_entries_sql


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the left operand's well-formed lines as tab-separated text in the result format."""
    lines = read_table(spark, data_dir, "operand_lines").filter(col("operand") == LEFT)
    path = new_checkpoint_path(spark, "export")
    write_matrix(parse_lines(lines).filter(is_well_formed()), path)
    return read_lines(spark, path).select("line_text")


TSV_SINK_SQL = rf"""
WITH printed AS (
    SELECT i, j, v, CAST(v AS VARCHAR) AS plain,
        trim(regexp_replace(plain, '[-.]|e.*', '', 'g'), '0') AS digits,
        split_part(plain, 'e', 1) AS mantissa
    FROM {parsed_entries_sql("M")}
)
SELECT concat_ws(chr(9), i, j, CASE
    WHEN isnan(v) THEN 'NaN'
    WHEN isinf(v) THEN if(v < 0, '-Infinity', 'Infinity')
    WHEN v = 0 OR (abs(v) >= 0.001 AND abs(v) < 1e7) THEN plain
    ELSE if(v < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' ||
        CASE WHEN mantissa <> plain THEN CAST(split_part(plain, 'e', 2) AS INT)
            WHEN abs(v) >= 1 THEN length(regexp_extract(plain, '[0-9]+')) - 1
            ELSE -length(regexp_extract(plain, '\.0*')) END
    END) AS line_text
FROM printed
"""


def partials_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partial products of the two operand tables and read them back."""
    path = new_checkpoint_path(spark, "terms")
    write_terms(partial_products(spark, data_dir), path)
    return read_terms(spark, path)


PARTIALS_WRITE_SQL = PARTIAL_PRODUCTS_SQL
