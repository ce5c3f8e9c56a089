"""Shared fragments of the reference SQL that defines each query's expected result.

Each ``queries`` module keeps a reference statement in DuckDB's dialect alongside the query. It is
not optimized for scale; the tests validate the Spark implementation against it.
"""

from warpweft.functions.lines import INDEX_PATTERN, VALUE_PATTERN


def non_null_entries_sql(table: str) -> str:
    """Return SQL that selects entries with non-null ``i``, ``j`` and ``v``."""
    return f"(SELECT i, j, v FROM {table} WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)"


def finite_entries_sql(table: str) -> str:
    """Return SQL that selects non-null entries with finite values."""
    return f"(SELECT i, j, v FROM {non_null_entries_sql(table)} WHERE isfinite(v))"


def cells_sql(table: str) -> str:
    """Return SQL that sums finite entries by coordinate."""
    return f"(SELECT i, j, sum(v) AS v FROM {finite_entries_sql(table)} GROUP BY i, j)"


def terms_sql(left: str, right: str) -> str:
    """Return SQL for the unaggregated terms of a matrix product, with their shared index."""
    return f"(SELECT a.i, a.j AS k, b.j, a.v * b.v AS v FROM {left} a JOIN {right} b ON a.j = b.i)"


def product_sql(left: str, right: str) -> str:
    """Return SQL that computes the cells of a matrix product."""
    return (
        f"(SELECT i, j, 0.0 + sum(v) AS v FROM {terms_sql(left, right)} GROUP BY i, j)"
    )


def deduplicated_updates_sql(operand: str) -> str:
    """Return SQL for the entries appended to an operand, with redeliveries deduplicated."""
    updates = f"entry_updates WHERE operand = '{operand}'"
    return non_null_entries_sql(
        f"(SELECT DISTINCT * EXCLUDE (arrived_at) FROM {updates})"
    )


def latest_edits_sql(value_predicate: str) -> str:
    """Return SQL for each cell's latest valid edit; set edits must satisfy ``value_predicate``."""
    return f"""(
        SELECT i, j, edit_id, edit_kind, v FROM cell_edits
        WHERE i IS NOT NULL AND j IS NOT NULL
          AND (edit_kind = 'delete' OR (edit_kind = 'set' AND {value_predicate}))
        QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY edited_at DESC, edit_id DESC) = 1
    )"""


def parsed_lines_sql(lines: str) -> str:
    """Return SQL that adds parsed ``i``, ``j`` and ``v`` columns; malformed fields are null."""

    def parse_field_sql(position: int, pattern: str, data_type: str) -> str:
        text = f"split_part(line_text, ',', {position})"
        return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"

    return rf"""(
        SELECT *,
            {parse_field_sql(1, INDEX_PATTERN, "BIGINT")} AS i,
            {parse_field_sql(2, INDEX_PATTERN, "BIGINT")} AS j,
            if(regexp_matches(line_text, '[\r\n]'), NULL, {parse_field_sql(3, VALUE_PATTERN, "DOUBLE")}) AS v
        FROM {lines}
    )"""


def parsed_entries_sql(operand: str) -> str:
    """Return SQL for the entries parsed from an operand's well-formed lines."""
    return non_null_entries_sql(
        parsed_lines_sql(f"(FROM operand_lines WHERE operand = '{operand}')")
    )


LEFT_ENTRIES_SQL = non_null_entries_sql("left_entries")
RIGHT_ENTRIES_SQL = non_null_entries_sql("right_entries")
LEFT_CELLS_SQL = cells_sql("left_entries")
RIGHT_CELLS_SQL = cells_sql("right_entries")
LINK_CELLS_SQL = cells_sql("link_entries")
MESH_CELLS_SQL = cells_sql("mesh_entries")
CELL_PRODUCT_SQL = product_sql(LEFT_CELLS_SQL, RIGHT_CELLS_SQL)

LINKS_SQL = f"""(
    SELECT i, j, sum(v) AS v FROM {finite_entries_sql("link_entries")} WHERE i <> j AND v > 0 GROUP BY i, j
)"""

DENSE_CELLS_SQL = """(
    SELECT i, CAST(generate_subscripts(vals, 1) - 1 AS INT) AS j, CAST(unnest(vals) AS DOUBLE) AS v
    FROM dense_rows
    WHERE len(vals) = 8 AND len(list_filter(vals, lambda x: isfinite(x))) = 8
)"""
