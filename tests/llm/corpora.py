"""Small test corpora. All text, including the insults, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warpweft.plans.sizes import literal_frame

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row n_copies content score predicted label rank fingerprint group component_id leader "
    "chunk offset hits n_words hit_words size start block target taken count batch part a.b"
).split()

INSULTS = ["nitwit", "dunderhead", "rotter"]

SYLLABLES = {
    "aa": ["the", "an", "ing", "wh", "ou", "st", "ed", "ly", "or", "re"],
    "bb": ["sch", "ein", "ung", "ö", "keit", "ge", "zu", "pf", "ach", "ie"],
    "cc": ["ко", "ни", "ста", "вы", "жд", "про", "ет", "ля", "ом", "чи"],
}


def generate_text(seed: int, n_words: int = 80, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    punctuation = ["", "", "", "", "", "", ",", "."]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(punctuation) for word in words)


def insert_insults(text: str) -> str:
    """Insert an insult after every twentieth word."""
    words = enumerate(text.split(), len(text))
    return " ".join(
        word if n % 20 else f"{word} {INSULTS[n // 20 % 3]}" for n, word in words
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty and long texts, ties, and duplicate IDs/rows."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "two words",
        "TWO\nwords ",
        "ÉCOLE école İstanbul ǅ 東京 😀 a\u00a0b\u2003 c\u3000 d▁ e \x00 \x1c f",
        "12345 !!! ...",
        "<|endoftext|> <s> it's  </s>\n\n<unk><|endoftext|>\n",
        generate_text(1, 60_000),
        "z" * 70_000,
        generate_text(2),
        generate_text(2),
    ]
    rows = [
        (10 * n - 30, text, "aa", f"s{n % 3}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    return rows + [
        (500, generate_text(3), None, None, None),
        (500, generate_text(3), None, None, None),
        (500, generate_text(4), "bb", "é", 7),
        (None, generate_text(3), "aa", "s0", -1),
        (None, generate_text(5), "aa", "", 0),
        (None, None, None, None, None),
        (2**62, generate_text(6), "aa", "s1", 2**62),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame for the named corpus table. Omitted trailing columns are null."""
    return literal_frame(spark, list(rows), SCHEMAS[name])


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return literal_frame(spark, list(labels), f"doc_id long, label {label_type}")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all three corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
