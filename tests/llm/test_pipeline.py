"""End-to-end tests for the corpus pipeline with injected bad records, edge cases and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import insert_insults, generate_text, write_corpus
from tests.support import rows
from warpweft.llm.documents import read_corpus_table
from warpweft.llm.recipe import END_ID, OUTPUT_TOKENIZER
from warpweft.llm.token_output import read_token_ids
from warpweft.plans.lineage import materialize

TOXIC = set(range(0, 200, 7))
COPIES = {200, 201, 202}
LEAKS = {203, 204}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = [
        insert_insults(generate_text(n, 400)) if n in TOXIC else generate_text(n, 400)
        for n in range(200)
    ]
    texts += [texts[1], texts[2].upper(), f"{texts[3]} more"]
    texts += [
        f"{generate_text(300)} {generate_text(900, 12)}",
        f"{generate_text(901, 4)} {generate_text(301)}",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, "aa", f"s{n % 3}", len(text)) for n, text in enumerate(texts)
        ],
        labels=[(n, 1, int(n in TOXIC)) for n in range(120)],
        benchmark=[(0, generate_text(900, 30)), (1, generate_text(901, 4))],
    )


def run_pipeline_stages(spark, docs, data_dir) -> list[list[tuple]]:
    """Return each stage's output rows. All stages but the last must preserve the input schema."""
    results, dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(rows(docs))
    *_, mixed, written = results
    expected_stream = plain.token_stream(mixed, OUTPUT_TOKENIZER, END_ID)
    assert Counter(written) == Counter(row[:4] for row in expected_stream)
    return results


def test_each_stage_removes_only_its_injected_records(spark, planted_dir, tmp_path):
    docs = read_corpus_table(spark, planted_dir, "documents")
    non_toxic, deduped, decontaminated, mixed, written = run_pipeline_stages(
        spark, docs, planted_dir
    )
    remaining_ids = set(range(205))
    for stage_rows, injected_ids in (
        (non_toxic, TOXIC),
        (deduped, COPIES),
        (decontaminated, LEAKS),
    ):
        remaining_ids -= injected_ids
        assert [row[0] for row in stage_rows] == sorted(remaining_ids)
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) <= 3
    source_fractions = {
        source: n / len(mixed) for source, n in Counter(row[3] for row in mixed).items()
    }
    assert source_fractions == pytest.approx(
        {"s0": 5 / 8, "s1": 2 / 8, "s2": 1 / 8}, abs=0.03
    )

    output_dir = str(tmp_path / "ids")
    assert rows(corpus_pipeline.run(spark, planted_dir, output_dir)) == written
    assert rows(read_token_ids(spark, output_dir, with_ids=False)) == written
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, planted_dir, output_dir)


def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, planted_dir, odd_docs
):
    non_toxic, deduped, decontaminated, mixed, _ = run_pipeline_stages(
        spark, odd_docs, planted_dir
    )
    assert non_toxic == rows(odd_docs) and decontaminated == deduped
    assert set() < set(mixed) < set(deduped) < set(non_toxic)


def test_empty_input_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
