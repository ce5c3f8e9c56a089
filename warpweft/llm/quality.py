"""Document quality scoring with a factorisation machine (Rendle, 2010).

A document is a sparse vector of text statistics, hashed words and hashed metadata. Each feature
has a weight and a short vector of latent factors, and each pair of features interacts through the
inner product of their factors. The sum over all pairs is half the difference between the squared
sum of the factors and their sum of squares, so scoring is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from warpweft.llm.batches import (
    apply_kernel,
    sizes_to_offsets,
    flatten_strings,
    lists_from_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from warpweft.llm.documents import repartition_if_small, sanitized_text
from warpweft.llm.training import (
    SampleLimits,
    optimise_with_adam,
    prior_log_odds,
    sigmoid,
    training_sample,
)
from warpweft.llm.words import WHITE_SPACE, Words

THRESHOLD = 0.3
N_FACTORS = 8

# Byte classes whose frequencies are used as features; the last holds symbols rare in prose.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)

# Word count thresholds. Each adds an indicator feature for texts with fewer words.
_LENGTH_THRESHOLDS = np.array([2, 4, 6, 8, 12, 16, 24, 32, 64])

_N_STATISTICS = len(_BYTE_CLASSES) + len(_LENGTH_THRESHOLDS) + 6
_N_WORD_SLOTS, _N_METADATA_SLOTS = 2**15, 2**10
_N_FEATURES = _N_STATISTICS + _N_WORD_SLOTS + _N_METADATA_SLOTS

# Scale statistics above the hashed features to avoid overfitting to the words of a small sample.
_STATISTIC_SCALE, _HASHED_SCALE = 4.0, 0.1
_STEPS = 600
_BATCH_ROWS = 64
_RATE = 0.03
_PENALTY = 0.1


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_ids: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_ids + 1] - self.bounds[row_ids]
        indices = concat_ranges(self.bounds[row_ids], sizes)
        return SparseRows(
            self.features[indices], self.values[indices], sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a global bias, plus a weight and a latent factor vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int
    ) -> FactorisationMachine:
        """Minimise the L2-regularised logistic loss. Without both classes, only the bias is set."""
        rng = np.random.default_rng(0)
        model = cls(
            np.array([prior_log_odds(labels)]),
            np.zeros(n_features, np.float32),
            np.zeros((n_features, N_FACTORS), np.float32),
        )

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            return model.gradients(
                rows.take(batch), labels[batch], _PENALTY / len(labels)
            )

        if 0 < labels.sum() < len(labels):
            model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
            optimise_with_adam(
                [model.bias, model.weights, model.factors],
                compute_gradients,
                _STEPS,
                _RATE,
            )
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        margins, terms, sums = self._forward(rows)
        errors = (sigmoid(margins) - labels) / len(labels)
        row_ids = offsets_to_segment_ids(rows.bounds)
        weighted_errors = errors[row_ids] * rows.values
        weight_grad, *per_factor_grads = (
            np.bincount(rows.features, weighted_errors * multiplier, len(self.weights))
            for multiplier in (1, *(sums[row_ids] - terms).T)
        )
        factor_grad = (
            np.array(per_factor_grads, self.factors.dtype).T + penalty * self.factors
        )
        return [errors.sum(), weight_grad + penalty * self.weights, factor_grad]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.bounds)
        unary_terms = self.weights[rows.features] * rows.values - 0.5 * np.vecdot(
            terms, terms
        )
        return (
            self.bias
            + segment_sums(unary_terms, rows.bounds)
            + 0.5 * np.vecdot(sums, sums),
            terms,
            sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train a model on a sample of the documents in ``labels``, where ``label`` 1 means good.

    ``metadata`` lists extra feature columns of ``docs``. Numeric columns are bucketed by order of
    magnitude, all others are categorical, and null is its own category. Features are extracted
    on the executors, and only they are collected. Without examples of both classes, the model
    scores every row with the smoothed fraction of good examples.
    """

    def build_feature_lists(texts: pa.Array, metadata_slots: pa.Array) -> pa.Array:
        features, values, offsets = extract_features(texts, metadata_slots)
        pairs = pa.record_batch(
            {"feature": features, "value": values}
        ).to_struct_array()
        return lists_from_offsets(pairs, offsets)

    with training_sample(
        docs, labels, limits, [_metadata_slots(docs, metadata)]
    ) as sample:
        return_type = "array<struct<feature: int, value: float>>"
        entries = apply_kernel(
            build_feature_lists, return_type, col("text"), col("metadata")
        )
        is_good = (col("label").cast("int") == 1).alias("good")
        examples = sample.select("rank", is_good, entries.alias("entries")).toArrow()
    examples = examples.sort_by("rank")
    entries = examples["entries"].combine_chunks()
    rows = SparseRows(
        *(array.to_numpy() for array in (*entries.values.flatten(), entries.offsets))
    )
    model = FactorisationMachine.fit(rows, examples["good"].to_numpy(), _N_FEATURES)
    return QualityModel(model, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, without a shuffle.

    Null and empty texts are scored as zero-length texts. A score at or above ``threshold`` is
    predicted good. Duplicate rows and null ids are scored like any other row, extra columns not
    in the model's metadata are ignored, and empty input returns no rows.
    """

    def predict_proba(texts: pa.Array, metadata_slots: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(model.machine.margins(extract_features(texts, metadata_slots)))
        )

    inputs = docs.select(
        "doc_id", sanitized_text().alias("text"), _metadata_slots(docs, model.metadata)
    )
    score = apply_kernel(predict_proba, "double", col("text"), col("metadata"))
    scored = repartition_if_small(inputs).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_features(texts: pa.Array, metadata_slots: pa.Array) -> SparseRows:
    """Build sparse features from text statistics, square-root term frequencies and metadata."""
    words = Words.of(texts, WHITE_SPACE)
    word_slots = (words.hashes() % _N_WORD_SLOTS).astype(np.int64)
    doc_term_keys = offsets_to_segment_ids(words.bounds) * _N_WORD_SLOTS + word_slots
    unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
    row_ids, word_slots = np.divmod(unique_keys, _N_WORD_SLOTS)
    term_freqs = counts / np.diff(words.bounds)[row_ids]
    term_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))

    statistics = (
        _compute_text_statistics(texts, words, doc_term_keys, term_freqs, term_offsets)
        * _STATISTIC_SCALE
    )
    metadata = metadata_slots.flatten().to_numpy().reshape(len(texts), -1)
    statistic_ids = np.broadcast_to(np.arange(_N_STATISTICS), statistics.shape)
    fixed_ids = np.hstack([statistic_ids, _N_STATISTICS + _N_WORD_SLOTS + metadata])
    fixed_values = np.hstack([statistics, np.full(metadata.shape, _HASHED_SCALE)])
    insert_positions = np.repeat(term_offsets[:-1], fixed_ids.shape[1])
    features = np.insert(
        _N_STATISTICS + word_slots, insert_positions, fixed_ids.ravel()
    )
    values = np.insert(
        np.sqrt(term_freqs) * _HASHED_SCALE, insert_positions, fixed_values.ravel()
    )
    offsets = term_offsets + np.arange(len(texts) + 1) * fixed_ids.shape[1]
    return SparseRows(features.astype(np.int32), values.astype(np.float32), offsets)


def _compute_text_statistics(
    texts: pa.Array,
    words: Words,
    doc_term_keys: np.ndarray,
    term_freqs: np.ndarray,
    term_offsets: np.ndarray,
) -> np.ndarray:
    """Return one row of statistics per text, each ranging from 0 to about 1."""
    data, offsets = flatten_strings(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class.take(data)
    class_positions = (
        np.flatnonzero(classes == i + 1) for i in range(len(_BYTE_CLASSES))
    )
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.bounds)
    word_lengths = np.diff(words.gaps) - 1

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds, np.int64) / np.maximum(n_words, 1)

    return np.column_stack(
        [
            *(
                np.sqrt(np.diff(np.searchsorted(pos, offsets)) / (n_bytes + 1))
                for pos in class_positions
            ),
            (n_words[:, None] < _LENGTH_THRESHOLDS) / _STATISTIC_SCALE,
            average_over_words(np.minimum(word_lengths, 20)) / 20,
            average_over_words(word_lengths == 1),
            average_over_words(word_lengths <= 3),
            average_over_words(np.diff(doc_term_keys, prepend=-1) == 0),
            np.diff(term_offsets) / np.maximum(n_words, 1),
            np.sqrt(segment_sums(term_freqs**2, term_offsets)),
        ]
    )


def _metadata_slots(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = floor(signum(value) * log2(1 + F.abs(value.cast("double"))))
        return pmod(xxhash64(lit(name), value.cast("string")), _N_METADATA_SLOTS)

    return F.array(*map(hash_column, columns)).cast("array<long>").alias("metadata")
