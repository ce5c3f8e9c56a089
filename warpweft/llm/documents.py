"""Helpers for reading corpus tables and joining operator results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from warpweft.plans.sizes import estimated_bytes, get_shuffle_partitions
from warpweft.sources.tables import get_table_path

# Below this on-disk size per core, a table may be a single row group read by one task.
_BYTES_PER_CORE = 4 * 2**20

# Rows that need more copies than this are replicated across tasks in batches of this size.
_COPY_BATCH_SIZE = 2**10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from a directory of Parquet tables."""
    return spark.read.parquet(get_table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table that is too small to use every core; return larger tables unchanged."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(docs) >= cores * _BYTES_PER_CORE:
        return docs
    return docs.repartition(cores, xxhash64("doc_id", "text"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, repartitioning small inputs for CPU-heavy work."""
    return repartition_if_small(docs.select("doc_id", sanitized_text().alias("text")))


def row_key(*extra_cols: Column) -> Column:
    """Build a composite key from the id and a content hash, as ids may be null or duplicated.

    Keys are never null, are safe to use as join keys, and sort by id with null ids last.
    """
    return struct(
        isnull("doc_id").alias("has_no_id"),
        col("doc_id"),
        xxhash64(sanitized_text(), *extra_cols).alias("content"),
    )


def repeat_rows(
    docs: DataFrame, key: Column, copy_counts: DataFrame, max_copies: int = 1
) -> DataFrame:
    """Replicate one row per ``key`` in ``copy_counts`` ``n_copies`` times, preserving all columns.

    Each row is packed into a struct to avoid column name collisions. Duplicates are merged before
    the only shuffle, which the join reuses as long as both join keys have the same type.
    """
    key = key.cast(copy_counts.schema["key"].dataType)
    packed = docs.select(key.alias("key"), struct(docs["*"]).alias("row"))
    selected = packed.dropDuplicates(["key"]).join(copy_counts, "key")
    return explode_copies(selected, max_copies).select("row.*")


def explode_copies(df: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row ``n_copies`` times, adding a zero-based ``copy`` index.

    Rows must have a ``key`` and a positive ``n_copies``. ``max_copies`` is the largest expected
    count; it affects only the query plan, not the result.
    """
    last_index = col("n_copies") - 1
    copy_index = explode(sequence(lit(0), last_index))
    if max_copies <= _COPY_BATCH_SIZE:
        return df.withColumn("copy", copy_index)
    batched_copy_index = explode(
        sequence("lot", least(col("lot") + _COPY_BATCH_SIZE - 1, last_index))
    )
    batched_copies = (
        df.filter(last_index >= _COPY_BATCH_SIZE)
        .withColumn("lot", explode(sequence(lit(0), last_index, lit(_COPY_BATCH_SIZE))))
        .repartition(get_shuffle_partitions(df.sparkSession), "key", "lot")
        .select(*df.columns, batched_copy_index.alias("copy"))
    )
    return (
        df.filter(last_index < _COPY_BATCH_SIZE)
        .withColumn("copy", copy_index)
        .unionByName(batched_copies)
    )
