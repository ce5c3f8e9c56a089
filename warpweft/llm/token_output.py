"""Write and read a corpus as packed token ids, sorted by document id.

The output folder contains ``part-RANGE-NUMBER.s8b`` files (see :mod:`warpweft.llm.token_file`) and
a Parquet ``manifest``. Spark commits the manifest last, so a folder without one is incomplete.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number, xxhash64

from warpweft.llm.batches import balanced_slices, iter_byte_batches, lists_from_offsets
from warpweft.llm.documents import sanitized_text
from warpweft.llm.token_file import SUFFIX, TokenFileReader, TokenFileWriter
from warpweft.llm.tokenizing import TokenizerFile
from warpweft.plans.sizes import MOST_PARTITIONS, partitions_for_frame
from warpweft.plans.skew import deterministic_salt
from warpweft.sources.folders import Folder, writer_with_success_marker

MANIFEST_SCHEMA = "name string, n_docs long, n_ids long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

FILE_BYTES = 2**28

# Large enough for words to repeat within a batch, since each distinct word is encoded only once.
_ENCODE_BATCH_BYTES = 2**25
_DECODE_BATCH_IDS = 2**18


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``path`` must not exist and must be accessible to both Spark and PyArrow. Texts are
    range-partitioned by id in a single shuffle, and each task streams its partition into files of
    about ``file_bytes``, which bounds the footer tables held in memory by writers and readers.
    Documents never span files. Each file is written under a temporary name and renamed on
    completion, and task retries produce identical bytes.

    A null or empty text is written as just ``end_id``. Duplicate rows are preserved; ties on id
    are broken by the XXH64 of the text, and null ids sort last. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    folder = Folder(docs.sparkSession, path)
    folder.require_absent()
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), "content"]
    sorted_texts = (
        texts.withColumns(
            {"content": xxhash64("text"), "repeat": deterministic_salt(texts)}
        )
        .repartitionByRange(partitions_for_frame(docs), *sort_keys, "repeat")
        .sortWithinPartitions(*sort_keys)
    )
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            _encode_documents(batches, tokenizer, end_id), uri, file_bytes
        )

    writer_with_success_marker(
        sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA)
    ).parquet(f"{path}/manifest")


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a folder into ``(doc_id, start, n_tokens, ids_crc32)`` and, optionally, ``ids``.

    ``start`` is the document's global token offset, and ``ids_crc32`` is the checksum of its ids
    as little-endian 32-bit integers. ``start`` and ``n_tokens`` both include end tokens. Reading
    fails if a file's document or token count does not match the manifest.
    """
    if not Folder(spark, f"{path}/manifest").is_finished():
        raise FileNotFoundError(f"{path} holds no finished token files")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # An unpartitioned window is safe because the manifest has only one small row per file.
    by_name = Window.orderBy("name")
    files = manifest.select(
        "*",
        (F.sum("n_ids").over(by_name) - col("n_ids")).alias("start"),
        (row_number().over(by_name) - 1).alias("number"),
    ).repartitionById(min(max(manifest.count(), 1), MOST_PARTITIONS), "number")
    read_partition = partial(
        _read_files, folder=Folder(spark, path).uri, with_ids=with_ids
    )
    schema = f"{DOCUMENT_SCHEMA}, ids array<long>" if with_ids else DOCUMENT_SCHEMA
    return files.mapInArrow(read_partition, schema)


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_id: int
) -> Iterator[tuple]:
    """Yield small ``(doc_ids, ids, ends)`` batches for :meth:`TokenFileWriter.append`."""
    encoder = None
    for batch in batches:
        encoder = encoder or tokenizer.load()
        doc_ids = batch["doc_id"]
        texts = iter_byte_batches(batch["text"], _ENCODE_BATCH_BYTES)
        for encoded in chain.from_iterable(map(encoder.encode, texts)):
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy(), ends, end_id)
            yield doc_ids[: len(ends)], ids, ends + np.arange(1, len(ends) + 1)
            doc_ids = doc_ids[len(ends) :]


def _write_files(
    batches: Iterator[tuple], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write ``batches``, rolling over at ``file_bytes``, and yield a manifest row per file."""
    fs, folder = _open_folder(folder)
    for file_index, first_batch in enumerate(batches):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:06d}{SUFFIX}"
        temp_path = f"{folder}/_{uuid.uuid4().hex}.unfinished"
        with fs.open_output_stream(temp_path) as sink:
            writer = TokenFileWriter(sink)
            for batch in chain([first_batch], batches):
                writer.append(*batch)
                if writer.n_bytes >= file_bytes:
                    break
            writer.finish()
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            {"name": [name], "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    fs, folder = _open_folder(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['name']}") as source:
            reader = TokenFileReader(source)
            if (len(reader.doc_ids), reader.bounds[-1]) != (
                entry["n_docs"],
                entry["n_ids"],
            ):
                raise ValueError(
                    f"{entry['name']} is not the file that the manifest lists"
                )
            yield from _read_documents(reader, entry["start"], with_ids)


def _read_documents(
    reader: TokenFileReader, file_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for rows in balanced_slices(np.diff(reader.bounds), _DECODE_BATCH_IDS):
        offsets = reader.bounds[rows.start : rows.stop + 1]
        ids, bounds = (
            reader.ids(offsets[0], offsets[-1]).astype("<u4"),
            offsets - offsets[0],
        )
        columns = {
            "doc_id": reader.doc_ids[rows],
            "start": file_start + offsets[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)
            ],
        }
        if with_ids:
            columns["ids"] = lists_from_offsets(ids.astype(np.int64), bounds)
        yield pa.record_batch(columns)
