"""Size estimates used for all broadcast decisions and explicit partition counts."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_PARTITION = 16 * 2**20

# In-memory size of a row with two indices and a value.
_BYTES_PER_ENTRY = 32

# Part files are numbered with five digits; beyond that, name order is not partition order.
MOST_PARTITIONS = 100_000

# Typical Parquet expands by less than this factor when decoded; repetitive data expands far more.
_TYPICAL_COMPRESSION_RATIO = 8

# Below the byte threshold, even highly compressed files hold few rows. Above the file limit,
# reading the footers is too expensive for a broadcast check.
_BYTES_WORTH_COUNTING = 2**16
_MOST_FILES_COUNTED = 1000


def estimated_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for a scan, and the worst case after a join."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``, in memory as well.

    Spark's estimate is the compressed size, and a few megabytes can hold a hundred million
    regular entries. The rows of the files, times their width, must therefore be in proportion.
    """
    size = estimated_bytes(frame)
    threshold = _broadcast_threshold(frame)
    if size > threshold or size < _BYTES_WORTH_COUNTING:
        return size <= threshold
    files = tuple(path for path in frame.inputFiles() if path.endswith(".parquet"))
    if len(files) > _MOST_FILES_COUNTED:
        return False
    n_rows = _count_parquet_rows(frame.sparkSession.sparkContext, files, size)
    return (
        n_rows * frame._jdf.schema().defaultSize()
        <= _TYPICAL_COMPRESSION_RATIO * threshold
    )


def prevent_unsafe_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join if only its compressed size makes the DataFrame look broadcastable."""
    is_within_threshold = estimated_bytes(frame) <= _broadcast_threshold(frame)
    return (
        frame.hint("merge")
        if is_within_threshold and not is_broadcastable(frame)
        else frame
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large shuffle: as configured, but at least one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(configured, spark.sparkContext.defaultParallelism), MOST_PARTITIONS)


def partitions_for_frame(frame: DataFrame) -> int:
    """Choose a partition count by data size, from one per core to the shuffle partition count."""
    spark = frame.sparkSession
    n_partitions = estimated_bytes(frame) // _BYTES_PER_PARTITION
    return min(
        max(n_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def entries_per_task(spark: SparkSession) -> int:
    """Return how many entries a task should sort or sum, from Spark's advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(size // _BYTES_PER_ENTRY, 1)


def partitions_for_entries(spark: SparkSession, n_entries: float) -> int:
    """Choose a partition count that bounds task memory, even above the shuffle partition count."""
    n_partitions = int(n_entries // entries_per_task(spark))
    return min(
        max(n_partitions, spark.sparkContext.defaultParallelism), MOST_PARTITIONS
    )


def repartition_if_large(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a materialized join input if the shuffle partition count is too low for it."""
    spark = frame.sparkSession
    n_rows = _count_parquet_rows(
        spark.sparkContext, tuple(frame.inputFiles()), estimated_bytes(frame)
    )
    n_partitions = partitions_for_entries(spark, n_rows)
    return (
        frame.repartition(n_partitions, *keys)
        if n_partitions > get_shuffle_partitions(spark)
        else frame
    )


def repartition_across_cores(frame: DataFrame) -> DataFrame:
    """Repartition a small DataFrame, which Spark reads in one task, before costly per-row work."""
    if is_broadcastable(frame):
        return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)
    return frame


def literal_frame(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, since Spark has no size statistics for a Python list."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _broadcast_threshold(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@lru_cache(maxsize=256)
def _count_parquet_rows(
    context: SparkContext, files: tuple[str, ...], size: int
) -> int:
    """Count rows from Parquet footers. ``size`` is in the cache key to detect rewritten files."""
    apache = context._jvm.org.apache
    hadoop_conf = context._jsc.hadoopConfiguration()
    to_path = apache.hadoop.fs.Path
    to_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath
    to_uri = context._jvm.java.net.URI
    open_file = apache.parquet.hadoop.ParquetFileReader.open
    options = apache.parquet.HadoopReadOptions.builder(hadoop_conf).build()

    def read_row_count(path: str) -> int:
        with closing(
            open_file(to_file(to_path(to_uri(path)), hadoop_conf), options)
        ) as reader:
            return reader.getRecordCount()

    return sum(map(read_row_count, files))
