"""Convert raw documents to packed token IDs: ``python corpus_pipeline.py TABLES OUTPUT``.

``TABLES`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous stage, and all but the last return input rows with
every column unchanged. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from warpweft.llm.decontamination import drop_contaminated
from warpweft.llm.documents import read_corpus_table
from warpweft.llm.mixing import mix_sources
from warpweft.llm.recipe import END_ID, OUTPUT_TOKENIZER, SOURCE_WEIGHTS
from warpweft.llm.simhash import drop_near_duplicates
from warpweft.llm.token_output import read_token_ids, write_token_ids
from warpweft.llm.tokenizing import TokenizerFile
from warpweft.llm.toxicity import drop_toxic, fit_toxicity
from warpweft.llm.training import select_training_labels
from warpweft.plans.lineage import (
    MaterializedFrame,
    new_checkpoint_path,
    scratch_tables,
)
from warpweft.session import build_session
from warpweft.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. No-op if there are no labels."""
    labels = select_training_labels(read_corpus_table(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(
        docs, fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest document ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, with up to three copies per row. Drop rows without words."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token IDs and return its position and checksum, read back from the files.

    If ``output`` is omitted, write to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_checkpoint_path(spark, "token-ids")
    write_token_ids(docs, output, TokenizerFile.read(OUTPUT_TOKENIZER), END_ID)
    return read_token_ids(spark, output, with_ids=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    if output:
        Folder(spark, output).require_absent()
    *selection_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with MaterializedFrame() as checkpoint:
        for _, stage in selection_stages:
            with scratch_tables():
                checkpoint.replace(stage(spark, docs, sf_dir))
            docs = checkpoint.frame
        return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument(
        "output", help="the folder for the token files; it must not exist"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
