"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTRY_SCHEMA = "i long, j long, v double"
VECTOR_SCHEMA = "i long, v double"
UPDATE_SCHEMA = (
    "update_id long, operand string, i long, j long, v double, "
    "made_at timestamp, arrived_at timestamp"
)
EDIT_SCHEMA = (
    "edit_id long, i long, j long, edit_kind string, v double, edited_at timestamp"
)

# Labels that identify the left and right operands of a product in tables and logs.
LEFT, RIGHT = OPERANDS = ("M", "N")

SCHEMAS = {
    "left_entries": ENTRY_SCHEMA,
    "right_entries": ENTRY_SCHEMA,
    "link_entries": ENTRY_SCHEMA,
    "mesh_entries": ENTRY_SCHEMA,
    "vector_entries": VECTOR_SCHEMA,
    "dense_rows": "i long, vals array<float>",
    "entry_updates": UPDATE_SCHEMA,
    "cell_edits": EDIT_SCHEMA,
    "index_info": "i long, block_id long, is_source boolean, class_name string, fold string",
    "row_targets": "i long, y double",
    "operand_lines": "file_name string, line_no long, operand string, line_text string",
    "run_files": "run_id long, operand string, file_name string, file_text string",
    "embeddings": "vec_id long, embedding array<float>",
    "lineitem": (
        "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_returnflag string"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table of matrix entries."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(path)
