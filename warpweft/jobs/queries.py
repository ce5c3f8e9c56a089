"""Queries that run the batch jobs on the tables in a data directory.

Each job writes to a new path in the shared checkpoint directory and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.inputs import (
    read_operand_cells,
    read_operand_entries,
    read_non_null_entries,
)
from warpweft.jobs import batches, ingest
from warpweft.jobs.appends import IncrementalProduct
from warpweft.jobs.edits import MutableMatrix, MutableProduct
from warpweft.jobs.tables import multiply_tables
from warpweft.operators.entries import sum_cells
from warpweft.plans.lineage import new_checkpoint_path
from warpweft.sources.tables import (
    ENTRY_SCHEMA,
    read_entries,
    read_table,
    get_table_path,
)
from warpweft.statements import (
    CELL_PRODUCT_SQL,
    LEFT_CELLS_SQL,
    LEFT_ENTRIES_SQL,
    RIGHT_CELLS_SQL,
    RIGHT_ENTRIES_SQL,
    latest_edits_sql,
    parsed_lines_sql,
    product_sql,
    terms_sql,
    deduplicated_updates_sql,
)


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the two operand tables, quarantining entries that contain nulls."""
    path = new_checkpoint_path(spark, "product")
    left_path, right_path = (
        get_table_path(data_dir, name) for name in ("left_entries", "right_entries")
    )
    multiply_tables(spark, left_path, right_path, f"{path}/cells", f"{path}/quarantine")
    return read_entries(spark, f"{path}/cells")


MATMUL_SQL = f"SELECT i, j, v FROM {product_sql(LEFT_ENTRIES_SQL, RIGHT_ENTRIES_SQL)}"


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed operand line with its file, line number and failure reason."""
    return ingest.find_malformed_lines(read_table(spark, data_dir, "operand_lines"))


MALFORMED_LINE_REPORT_SQL = f"""
SELECT file_name, line_no, operand, line_text, CASE
    WHEN line_text = '' THEN 'empty'
    WHEN len(string_split(line_text, ',')) < 3 THEN 'too_few_fields'
    WHEN i IS NULL THEN 'bad_row_index'
    WHEN j IS NULL THEN 'bad_column_index'
    ELSE 'bad_value' END AS reason
FROM {parsed_lines_sql("operand_lines")} WHERE i IS NULL OR j IS NULL OR v IS NULL
"""


def batch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, entry counts and term count of each submitted run."""
    return batches.run_status(read_table(spark, data_dir, "run_files"))


_RUNS_SQL = rf"""
WITH files AS (SELECT * FROM run_files WHERE operand IN ('M', 'N')),
pieces AS (SELECT *, regexp_split_to_array(file_text, '\r\n|\n|\r') AS parts FROM files),
texts AS (
    SELECT run_id, operand, unnest(if(parts[-1] = '', parts[:-2], parts)) AS line_text FROM pieces
),
lines AS {parsed_lines_sql("texts")},
runs AS (
    SELECT run_id, CASE
        WHEN count(DISTINCT f.operand) < 2 OR count(f.file_text) < count(f.operand)
            THEN 'missing_input'
        WHEN run_id IN (SELECT run_id FROM lines WHERE i IS NULL OR j IS NULL OR v IS NULL)
            THEN 'malformed'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT run_id FROM run_files) LEFT JOIN files f USING (run_id) GROUP BY run_id
),
terms AS (
    SELECT m.run_id, m.i, n.j, m.v * n.v AS v
    FROM lines m JOIN lines n ON m.run_id = n.run_id AND m.j = n.i
    WHERE m.operand = 'M' AND n.operand = 'N'
)
"""

BATCH_RUN_STATUS_SQL = f"""{_RUNS_SQL}
SELECT run_id, status, if(status = 'ok', 0, 1) AS exit_code,
    if(status = 'ok', coalesce(m.n, 0), NULL) AS m_entries,
    if(status = 'ok', coalesce(n.n, 0), NULL) AS n_entries,
    if(status = 'ok', coalesce(t.n, 0), NULL) AS n_terms
FROM runs
LEFT JOIN (SELECT run_id, count(*) AS n FROM lines WHERE operand = 'M' GROUP BY 1) m USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM lines WHERE operand = 'N' GROUP BY 1) n USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM terms GROUP BY 1) t USING (run_id)
"""


def batch_matmul_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product for every submitted run whose input is complete and well-formed."""
    path = new_checkpoint_path(spark, "runs")
    files = read_table(spark, data_dir, "run_files")
    batches.multiply_runs(files, f"{path}/cells", f"{path}/failures")
    return spark.read.schema(f"run_id long, {ENTRY_SCHEMA}").parquet(f"{path}/cells")


BATCH_MATMUL_RUNS_SQL = f"""{_RUNS_SQL}
SELECT run_id, i, j, sum(v) AS v FROM terms JOIN runs USING (run_id)
WHERE status = 'ok' GROUP BY run_id, i, j
"""


def matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit log into the stored left matrix and return the result."""
    cells = sum_cells(read_non_null_entries(spark, data_dir, "left_entries"))
    matrix = MutableMatrix(spark, new_checkpoint_path(spark, "matrix"), cells)
    matrix.merge(read_table(spark, data_dir, "cell_edits"))
    return matrix.read()


MATRIX_UPSERT_SQL = f"""
WITH edits AS {latest_edits_sql("v IS NOT NULL")}
SELECT i, j, v, edit_id FROM edits WHERE edit_kind = 'set'
UNION ALL SELECT i, j, sum(v), NULL FROM {LEFT_ENTRIES_SQL} ANTI JOIN edits USING (i, j)
GROUP BY i, j
"""


def product_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of appended entries to the stored product and return the affected cells."""
    product = IncrementalProduct(
        spark,
        new_checkpoint_path(spark, "product"),
        *read_operand_entries(spark, data_dir),
    )
    return product.append(read_table(spark, data_dir, "entry_updates"))


PRODUCT_DELTA_MERGE_SQL = f"""
WITH m AS (FROM {LEFT_ENTRIES_SQL} UNION ALL FROM {deduplicated_updates_sql("M")}),
n AS (FROM {RIGHT_ENTRIES_SQL} UNION ALL FROM {deduplicated_updates_sql("N")}),
touched AS (
    SELECT i, j FROM {terms_sql(deduplicated_updates_sql("M"), "n")}
    UNION SELECT i, j FROM {terms_sql("m", deduplicated_updates_sql("N"))}
)
SELECT i, j, before.v AS old_v, after.v AS new_v
FROM touched JOIN {product_sql("m", "n")} after USING (i, j)
LEFT JOIN {product_sql(LEFT_ENTRIES_SQL, RIGHT_ENTRIES_SQL)} before USING (i, j)
"""


def product_edit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log to the left operand and return the stored product's change feed."""
    left, right = read_operand_cells(spark, data_dir)
    product = MutableProduct(spark, new_checkpoint_path(spark, "product"), right, left)
    return product.refresh(read_table(spark, data_dir, "cell_edits"))


PRODUCT_EDIT_REFRESH_SQL = f"""
WITH edits AS {latest_edits_sql("isfinite(v)")},
edited AS (
    SELECT i, j, v FROM edits WHERE edit_kind = 'set'
    UNION ALL SELECT i, j, v FROM {LEFT_CELLS_SQL} ANTI JOIN edits USING (i, j)
)
SELECT i, j, before.v AS old_v, after.v AS new_v,
    CASE WHEN old_v IS NULL THEN 'insert' WHEN new_v IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind
FROM (SELECT DISTINCT i, j FROM {terms_sql("edits", RIGHT_CELLS_SQL)})
LEFT JOIN {CELL_PRODUCT_SQL} before USING (i, j)
LEFT JOIN {product_sql("edited", RIGHT_CELLS_SQL)} after USING (i, j)
WHERE old_v IS NOT NULL OR new_v IS NOT NULL
"""
