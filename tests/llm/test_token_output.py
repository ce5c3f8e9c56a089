"""Tests for Simple-8b encoding, the token file format and corpus write/read round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table
from tests.support import configured, read_part_files
from warpweft.llm import simple8b
from warpweft.llm.token_file import TokenFileReader, TokenFileWriter
from warpweft.llm.token_output import read_token_ids, write_token_ids
from warpweft.llm.tokenizing import TokenizerFile

TOKENIZER_NAME = "byte_bpe_50k.json"

NEAR_POWERS_OF_TWO = st.builds(
    lambda bits, delta: 2**bits - delta, st.integers(1, 63), st.integers(0, 2)
)
RUNS = st.tuples(
    NEAR_POWERS_OF_TWO | st.integers(0, 2**64 - 1), st.sampled_from([1, 2, 7, 130, 500])
)
NUMBERS = st.lists(RUNS, max_size=8).map(
    lambda runs: [n for n, size in runs for _ in range(size)]
)


def encode_simple8b_reference(values: list[int]) -> list[int]:
    """Encode values with greedy Simple-8b, one 64-bit word at a time."""
    fields, words = [min(value, 2**60 - 1) for value in values], []
    layouts = list(enumerate(zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())))
    while fields:
        for selector, (count, width) in layouts:
            if count <= len(fields) and max(fields[:count]) < 2**width:
                words.append(
                    selector << 60 | sum(fields[n] << n * width for n in range(count))
                )
                fields = fields[count:]
                break
    return words


def read_token_rows(spark, path) -> list[tuple]:
    return list(map(tuple, read_token_ids(spark, str(path)).orderBy("start").collect()))


@settings(deadline=None)
@given(NUMBERS, st.sampled_from([1, 5, 256, 1024]))
def test_pack_matches_greedy_reference_and_round_trips(values, block_size):
    words, escapes, _ = simple8b.pack(np.array(values, np.uint64), block_size)
    blocks = (
        values[start : start + block_size]
        for start in range(0, len(values), block_size)
    )
    assert words.tolist() == [
        word for block in blocks for word in encode_simple8b_reference(block)
    ]
    assert escapes.tolist() == [value for value in values if value >= 2**60 - 1]
    assert simple8b.unpack(words, escapes).tolist() == values


def test_every_selector_is_used_when_it_fits():
    for selector, (count, width) in enumerate(
        zip(simple8b.COUNTS, simple8b.WIDTHS.tolist())
    ):
        words = simple8b.pack(np.full(count, 2**width - 1)).words
        assert (words >> 60).tolist() == [selector]


@settings(deadline=None)
@given(st.lists(NUMBERS, max_size=4), st.data())
def test_token_file_supports_arbitrary_range_reads(ids_per_doc, data):
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink)
    for doc_id, ids in enumerate(ids_per_doc):
        writer.append(
            pa.array([-doc_id]), np.array(ids, np.uint64), np.array([len(ids)])
        )
    writer.finish()
    assert writer.n_bytes == sink.tell()
    reader = TokenFileReader(pa.BufferReader(sink.getvalue()))
    stream = sum(ids_per_doc, [])
    start, stop = sorted(data.draw(st.integers(0, len(stream))) for _ in range(2))
    assert reader.ids(start, stop).tolist() == stream[start:stop]
    assert reader.doc_ids.tolist() == [-doc_id for doc_id in range(len(ids_per_doc))]
    assert np.diff(reader.bounds).tolist() == list(map(len, ids_per_doc))


@pytest.mark.parametrize("size", [0, 7, 200])
def test_rejects_file_without_trailer(size):
    with pytest.raises(ValueError, match="not a finished"):
        TokenFileReader(pa.BufferReader(bytes(size)))


def test_edge_case_token_ids_round_trip_in_doc_id_order(spark, tmp_path, odd_docs):
    output_dir = tmp_path / "token ids é"
    write_token_ids(
        odd_docs, str(output_dir), TokenizerFile.read(TOKENIZER_NAME), end_id=50256
    )
    assert len(list(output_dir.glob("part-*.s8b"))) > 1
    assert read_token_rows(spark, output_dir) == plain.token_stream(
        make_edge_case_rows(), TOKENIZER_NAME, 50256
    )


def test_task_retry_does_not_affect_output(spark, tmp_path):
    tokenizer = TokenizerFile.read(TOKENIZER_NAME)

    class FailFirstAttemptTokenizer:
        def load(self):
            return tokenizer.load() if TaskContext.get().attemptNumber() else self

        def encode(self, texts):
            raise OSError("a failure made up for the test")

    texts = [generate_text(seed) for seed in range(40)]
    write_token_ids(
        documents(spark, texts),
        str(tmp_path / "ids"),
        FailFirstAttemptTokenizer(),
        end_id=0,
    )
    assert read_token_rows(spark, tmp_path / "ids") == plain.token_stream(
        list(enumerate(texts)), TOKENIZER_NAME, 0
    )


def test_file_rollover_recovers_from_mid_task_failure(spark, tmp_path):
    tokenizer = TokenizerFile.read(TOKENIZER_NAME)

    class FailMidTaskTokenizer:
        def load(self):
            self.encoder, self.n_calls = tokenizer.load(), 0
            return self

        def encode(self, texts):
            self.n_calls += 1
            if self.n_calls == 8 and not TaskContext.get().attemptNumber():
                raise OSError("a failure made up for the test")
            return self.encoder.encode(texts)

    texts = [generate_text(seed, 40) for seed in range(200)]
    output_dir = tmp_path / "ids"
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        write_token_ids(
            documents(spark, texts),
            str(output_dir),
            FailMidTaskTokenizer(),
            0,
            file_bytes=3000,
        )
    sizes = [file.stat().st_size for file in output_dir.glob("part-*")]
    assert len(sizes) > 2 * spark.sparkContext.defaultParallelism and max(sizes) < 6000
    assert read_token_rows(spark, output_dir) == plain.token_stream(
        list(enumerate(texts)), TOKENIZER_NAME, 0
    )


def test_rejects_file_that_does_not_match_manifest(spark, tmp_path):
    for name, text in {"short": "one", "long": "one two three"}.items():
        write_token_ids(
            documents(spark, [text]),
            str(tmp_path / name),
            TokenizerFile.read(TOKENIZER_NAME),
            0,
        )
    (short_file,), (long_file,) = tmp_path.glob("short/part-*"), tmp_path.glob(
        "long/part-*"
    )
    short_file.write_bytes(long_file.read_bytes())
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_token_rows(spark, tmp_path / "short")


def test_duplicate_rows_are_spread_across_files(spark, tmp_path):
    duplicate_rows = [(7, "the same")] * 1000
    docs = table(spark, "documents", duplicate_rows)
    write_token_ids(
        docs, str(tmp_path / "ids"), TokenizerFile.read(TOKENIZER_NAME), end_id=0
    )
    assert (
        len(list(tmp_path.glob("ids/part-*"))) == spark.sparkContext.defaultParallelism
    )
    assert read_token_rows(spark, tmp_path / "ids") == plain.token_stream(
        duplicate_rows, TOKENIZER_NAME, 0
    )


def test_empty_input_commits_output_without_part_files(spark, tmp_path, no_docs):
    write_token_ids(
        no_docs, str(tmp_path / "ids"), TokenizerFile.read(TOKENIZER_NAME), end_id=0
    )
    assert (
        read_token_rows(spark, tmp_path / "ids") == []
        and read_part_files(tmp_path / "ids") == ""
    )


def test_write_and_read_reject_existing_uncommitted_directory(spark, tmp_path, no_docs):
    with pytest.raises(FileExistsError):
        write_token_ids(
            no_docs, str(tmp_path), TokenizerFile.read(TOKENIZER_NAME), end_id=0
        )
    with pytest.raises(FileNotFoundError):
        read_token_ids(spark, str(tmp_path))
