"""Tests for the toxicity, quality and language classifiers: numerics, accuracy and edge cases."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    insert_insults,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import rows
from warpweft.llm.byte_network import ByteNetwork, extract_windows
from warpweft.llm.language import fit_languages, identify_languages
from warpweft.llm.quality import (
    FactorisationMachine,
    SparseRows,
    fit_quality,
    score_quality,
)
from warpweft.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from warpweft.llm.training import SampleLimits, is_held_out, training_sample

LANGUAGES = list(SYLLABLES)


def generate_corrupted_text(seed: int) -> str:
    """Generate text that is deliberately corrupted in one of three ways, chosen by the seed."""
    words = generate_text(seed).split()
    return [" $$ ".join(words), " ".join(words[:2] * 40), "!! ".join(words).upper()][
        seed % 3
    ]


def insert_repeated_insult(text: str) -> str:
    """Build synthetic toxic text by inserting the same insult after every twentieth word."""
    return " ".join(
        word if n % 20 else f"{word} rotter" for n, word in enumerate(text.split())
    )


def assert_gradients(parameters, gradients, loss_fn):
    """Check the largest entries of each gradient against finite differences of the loss."""
    for parameter, gradient in zip(parameters, gradients):
        for idx in np.argsort(-np.abs(gradient).ravel())[:4]:
            parameter.flat[idx] += 1e-6
            perturbed_loss = loss_fn()
            parameter.flat[idx] -= 1e-6
            assert (perturbed_loss - loss_fn()) / 1e-6 == pytest.approx(
                np.ravel(gradient)[idx], abs=1e-4
            )


def assert_one_valid_score_per_edge_case_row(scores_df):
    score_rows = scores_df.collect()
    assert Counter(row.doc_id for row in score_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in score_rows)
    score_by_id = {row.doc_id: row.score for row in score_rows}
    assert score_by_id[-30] == score_by_id[-20] and score_by_id[80] == pytest.approx(
        score_by_id[90]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        generate_text(n) if n % 5 else insert_insults(generate_text(n))
        for n in range(300)
    ]
    labels = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    return fit_toxicity(documents(spark, texts), labels)


@pytest.fixture(scope="module")
def quality(spark):
    docs = documents(
        spark,
        [
            generate_text(n, 40 + n) if n % 4 else generate_corrupted_text(n)
            for n in range(200)
        ],
    )
    labels = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    return fit_quality(docs, labels, metadata=["n_chars", "source"])


@pytest.fixture(scope="module")
def languages(spark):
    names = [LANGUAGES[0]] * 200 + LANGUAGES * 4
    docs = documents(
        spark,
        [generate_text(n, language=name) for n, name in enumerate(names)] + ["123"],
    )
    labels = make_labels_df(spark, enumerate([*names, "digits"]), "string")
    return fit_languages(docs, labels, SampleLimits(rows=12), steps=200)


def test_held_out_split_uses_crc32_of_doc_id(odd_docs):
    for doc_id, held_out in odd_docs.select("doc_id", is_held_out()).collect():
        assert held_out == (doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    def sample_texts(docs, limits):
        with training_sample(
            docs, make_labels_df(spark, [(n, 1) for n in range(90)]), limits
        ) as sample:
            return [text for _, text, _ in rows(sample)]

    docs = documents(spark, [f"{n:010d}" for n in range(100)])
    row_limited = sample_texts(docs, SampleLimits(rows=30))
    assert len(row_limited) == 30 and all(int(text) < 90 for text in row_limited)
    assert (
        sample_texts(docs.union(docs).repartition(5), SampleLimits(text_bytes=205))
        == row_limited[:20]
    )
    assert sample_texts(docs, SampleLimits(longest_text=9)) == []


def test_toxicity_model_classifies_unseen_texts(spark, toxicity):
    clean = [generate_text(n, n - 960) for n in range(1000, 1200)]
    docs = documents(spark, clean + [insert_insults(text).upper() for text in clean])
    assert [row[2] for row in rows(score_toxicity(docs, toxicity))] == [0] * 200 + [
        1
    ] * 200


def test_toxicity_score_is_independent_of_passage_position(spark, toxicity):
    filler = "the " * 50_000
    passage = insert_insults(generate_text(1, 4000))
    texts = [
        f"the the {passage} {filler * 2}",
        f"{filler} {passage} the the {filler}",
        filler * 2,
    ]
    _, (start_score, middle_score, clean_score), _ = zip(
        *rows(score_toxicity(documents(spark, texts), toxicity))
    )
    assert (
        start_score == pytest.approx(middle_score) and start_score > 1.5 * clean_score
    )


def test_megabyte_texts_are_flagged_only_when_toxic(spark, toxicity):
    clean = [generate_text(1, 200_000), generate_text(2, 1_000_000)]
    assert min(map(len, clean)) > 2**20
    docs = documents(spark, clean + [insert_repeated_insult(text) for text in clean])
    assert [row[2] for row in rows(score_toxicity(docs, toxicity))] == [0, 0, 1, 1]
    assert rows(drop_toxic(docs, toxicity).select("doc_id")) == [(0,), (1,)]


def test_toxic_passage_is_detected_at_any_offset(spark, toxicity):
    words = generate_text(1, 20_099).split()
    passage = insert_repeated_insult(generate_text(2, 140))
    offsets = [0, *range(9_000, 9_300, 30), len(words)]
    texts = [
        " ".join([*words[:offset], passage, *words[offset:]]) for offset in offsets
    ]
    docs = documents(spark, [*texts, None, " ".join(words)])
    assert [row[2] for row in rows(score_toxicity(docs, toxicity))] == [1] * len(
        texts
    ) + [0, 0]


def test_toxicity_handles_edge_cases_and_empty_input(odd_docs, no_docs, toxicity):
    assert_one_valid_score_per_edge_case_row(score_toxicity(odd_docs, toxicity))
    toxic_docs = odd_docs.withColumn("text", lit(insert_insults(generate_text(0))))
    assert rows(drop_toxic(odd_docs.union(toxic_docs), toxicity)) == rows(odd_docs)
    assert score_toxicity(no_docs, toxicity).isEmpty()


def test_quality_model_classifies_unseen_texts(spark, quality):
    texts = [
        text
        for n in range(1000, 1060)
        for text in (generate_corrupted_text(n), generate_text(n, 30 * (n - 999)))
    ]
    assert [
        row[2] for row in rows(score_quality(documents(spark, texts), quality))
    ] == [0, 1] * 60


def test_factorisation_machine_margins_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    bias = rng.normal(size=1)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3)) / 3
    model = FactorisationMachine(bias, weights, factors)
    dense = rng.normal(size=(4, 9))
    dense[1], dense[2, :5] = 0, 0
    row_indices, features = np.nonzero(dense)
    sparse = SparseRows(
        features, dense[dense != 0], np.searchsorted(row_indices, np.arange(5))
    )
    pairs = combinations(range(9), 2)
    interactions = sum(
        factors[a] @ factors[b] * dense[:, a] * dense[:, b] for a, b in pairs
    )
    assert model.margins(sparse) == pytest.approx(bias + dense @ weights + interactions)

    labels = np.array([0, 1, 1, 0])
    assert_gradients(
        [bias, weights, factors],
        model.gradients(sparse, labels, penalty=0),
        lambda: np.logaddexp(0, model.margins(sparse) * (1 - 2 * labels)).mean(),
    )


def test_quality_model_learns_xor_feature_interaction(spark):
    features = [(n, n % 2, n // 2 % 2) for n in range(500)]
    doc_rows = [
        (n, generate_text(n).upper() if is_upper else generate_text(n), None, f"s{s}")
        for n, is_upper, s in features
    ]
    docs = table(spark, "documents", doc_rows)
    labels = [(n, is_upper ^ s) for n, is_upper, s in features]
    model = fit_quality(docs, make_labels_df(spark, labels[:400]), metadata=["source"])
    assert (
        rows(score_quality(docs, model, threshold=0.5).drop("score"))[400:]
        == labels[400:]
    )


def test_quality_handles_edge_cases_and_empty_input(odd_docs, no_docs, quality):
    null_source_docs = odd_docs.withColumn("source", lit(None))
    assert_one_valid_score_per_edge_case_row(score_quality(null_source_docs, quality))
    assert score_quality(no_docs, quality).isEmpty()


def test_language_id_learns_rare_languages_and_scores_full_text(spark, languages):
    assert languages.languages == LANGUAGES
    texts = [generate_text(1000 + n, 6 + n, LANGUAGES[n % 3]) for n in range(90)]
    mixed_text = f"{generate_text(1, 4000, 'aa')} {generate_text(2, 12_000, 'bb')}"
    *monolingual_rows, mixed_row = rows(
        identify_languages(documents(spark, [*texts, mixed_text]), languages)
    )
    assert [language for _, language, _ in monolingual_rows] == LANGUAGES * 30
    assert mixed_row[1:] == ("bb", pytest.approx(0.77, abs=0.04))


def test_windows_do_not_cross_document_boundaries(languages):
    single_prediction = languages.predict(pa.array(["ou"]))[0].as_py()
    batched_prediction = languages.predict(
        pa.array([generate_text(1, 9, "cc"), "ou", generate_text(2, 9, "cc")])
    )[1].as_py()
    assert batched_prediction == pytest.approx(single_prediction)


def test_byte_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(parameter.astype(float) for parameter in ByteNetwork.initial(3, rng))
    )
    network.weights[:] = rng.normal(size=network.weights.shape) / 10
    data = rng.integers(255, size=400, dtype=np.uint8)
    classes = np.array([0, 2, 1])
    windows = extract_windows(data, np.array([0, 100, 390]), np.array([400, 400, 400]))
    assert_gradients(
        network,
        network.gradients(windows, classes),
        lambda: -np.log(network.probabilities(windows)[np.arange(3), classes]).mean(),
    )


def test_language_id_handles_edge_cases_and_empty_input(odd_docs, no_docs, languages):
    result_df = identify_languages(odd_docs, languages)
    assert_one_valid_score_per_edge_case_row(result_df)
    undetermined_df = result_df.filter("lang_pred = 'und' AND score = 0").select(
        "doc_id"
    )
    assert rows(undetermined_df) == [(None,), (-30,), (-20,), (-10,), (40,)]
    assert identify_languages(no_docs, languages).isEmpty()


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (fit_toxicity, score_toxicity),
        (fit_quality, score_quality),
        (fit_languages, identify_languages),
    ],
)
def test_training_handles_edge_case_rows_and_labels(spark, odd_docs, fit, score):
    labels = [
        (row[0], [0, 1, None][n % 3]) for n, row in enumerate(make_edge_case_rows() * 2)
    ] + [(999, 1)]
    assert_one_valid_score_per_edge_case_row(
        score(odd_docs, fit(odd_docs, make_labels_df(spark, labels)))
    )


def test_models_trained_without_labels_return_default_predictions(spark):
    docs = documents(spark, [generate_text(1)])
    empty_labels = make_labels_df(spark, [])
    assert score_toxicity(docs, fit_toxicity(docs, empty_labels)).first() == (
        0,
        pytest.approx(1 / 3),
        0,
    )
    assert score_quality(docs, fit_quality(docs, empty_labels)).first() == (0, 0.5, 1)
    assert identify_languages(docs, fit_languages(docs, empty_labels)).first() == (
        0,
        "und",
        0.0,
    )
