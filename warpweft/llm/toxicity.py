"""Linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

This is the classifier of Wang and Manning ("Baselines and bigrams", 2012) with a logistic loss.
Each feature is an n-gram's sublinear term frequency (TF) times its ratio, divided by the square
root of the text length. Each weight is a shared term, which alone is equivalent to naive Bayes,
plus a per-n-gram deviation.

These features shrink as a text grows, regardless of how toxic it is. Long texts are therefore
scored in overlapping windows that cover the full text, and get their maximum window score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, when

from warpweft.llm.batches import (
    KERNEL_BATCH_BYTES,
    apply_kernel,
    balanced_slices,
    sizes_to_offsets,
    iter_byte_batches,
    lists_from_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from warpweft.llm.documents import repartition_if_small, select_texts, sanitized_text
from warpweft.llm.training import (
    SampleLimits,
    optimise_with_adam,
    prior_log_odds,
    sigmoid,
    training_sample,
)
from warpweft.llm.words import NOT_ALPHANUMERIC, SPACE, Words
from warpweft.plans.lineage import MaterializedFrame

THRESHOLD = 0.5
NGRAM_LENGTHS = range(3, 7)

_SLOT_BITS = 22
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 2**17

# Added to every text's word count so that a single word cannot dominate a very short text.
_SMOOTHING_WORDS = 100

# The window size roughly matches the length of a typical training document.
# Windows overlap by 50%, so any passage of up to half a window is fully contained in one.
_WINDOW_WORDS = 300
_WINDOW_STEP = _WINDOW_WORDS // 2

# Fixed-point scale for per-word class rates. Integer sums are independent of aggregation order.
_RATE_SCALE = 2**20

# Additive smoothing for the ratios: four occurrences in 100-word texts, split across the classes.
_SMOOTHING = 4 * _RATE_SCALE / (100 + _SMOOTHING_WORDS)

# The number of selected n-grams is this factor times the square root of the minority class size.
_NGRAMS_PER_SQRT_EXAMPLES = 48

_PENALTY, _STEPS, _RATE = 0.02, 300, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash slots of the selected n-grams, their ratios and weights, and a bias."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the maximum toxicity probability across windows. ``text`` must not be null."""
        extractor = _FeatureExtractor(self.slots, self.ratios)

        def compute_logits(windows: pa.Array) -> np.ndarray:
            indices, values, bounds = extractor.of(windows)
            return segment_sums(values * self.weights[indices], bounds) + self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            batches, bounds = _extract_windows(texts)
            window_logits = np.concatenate(
                [compute_logits(windows) for windows in batches]
            )
            return pa.array(sigmoid(np.maximum.reduceat(window_logits, bounds[:-1])))

        return apply_kernel(predict_proba, "double", text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on a sample of the documents in ``labels``, where ``label`` 1 means toxic.

    Spark counts n-grams per class and selects those most significantly associated with toxicity,
    so benign words cannot offset toxic ones. Only the selected features are collected to the
    driver for fitting. If either class is missing, the model predicts the smoothed fraction of
    toxic examples for every text, or 1/3 if the sample is empty.
    """
    with training_sample(docs, labels, limits) as sample:
        sample = sample.select(
            "rank", "text", (col("label").cast("int") == 1).alias("toxic")
        )
        n_toxic, n_clean = sample.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        max_features = round(
            _NGRAMS_PER_SQRT_EXAMPLES * math.sqrt(min(n_toxic, n_clean))
        )
        slots, ratios = _log_count_ratios(sample, max_features)
        if not len(slots):
            return ToxicityModel(
                slots, ratios, ratios, math.log((n_toxic + 1) / (n_clean + 2))
            )
        features = (
            _FeatureExtractor(slots, ratios).column(col("text")).alias("features")
        )
        examples = sample.select("rank", "toxic", features).toArrow().sort_by("rank")
    return ToxicityModel(slots, ratios, *_fit_weights(examples, len(slots)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, without a shuffle.

    Null and empty texts have no n-grams, so their score depends only on the bias. Scores at or
    above ``threshold`` are predicted toxic. Duplicate rows and null ids are scored normally,
    other columns are ignored, and empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts toxic, preserving all columns."""
    return repartition_if_small(docs).filter(model.score(sanitized_text()) < threshold)


class _FeatureExtractor:
    """Computes scaled features for a model's selected n-grams."""

    def __init__(self, slots: np.ndarray, ratios: np.ndarray) -> None:
        self._slots, self._ratios = slots, ratios
        self._is_kept = np.zeros(2**_SLOT_BITS, bool)
        self._is_kept[slots] = True

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in CSR form: feature indices, values and row offsets."""
        rows, slots, sublinear_tf, lengths = _count_ngrams(texts, self._is_kept)
        indices = np.searchsorted(self._slots, slots)
        values = sublinear_tf * self._ratios[indices] / np.sqrt(lengths[rows])
        return indices, values, np.searchsorted(rows, np.arange(len(texts) + 1))

    def column(self, text: Column) -> Column:
        def extract_features(texts: pa.Array) -> pa.Array:
            indices, values, bounds = self.of(texts)
            pairs = {
                "gram": indices.astype(np.int32),
                "value": values.astype(np.float32),
            }
            return lists_from_offsets(pa.record_batch(pairs).to_struct_array(), bounds)

        return apply_kernel(
            extract_features, "array<struct<gram: int, value: float>>", text
        )


def _extract_windows(texts: pa.Array) -> tuple[Iterator[pa.Array], np.ndarray]:
    """Return the sliding windows of all texts in small batches, and each text's window offsets.

    A short or empty text produces one window. Longer texts produce only full-size windows, with
    the last one aligned to the end of the text.
    """
    words = Words.of(texts, NOT_ALPHANUMERIC)
    excess_words = np.maximum(np.diff(words.bounds) - _WINDOW_WORDS, 0)
    bounds = sizes_to_offsets(1 + (excess_words + _WINDOW_STEP - 1) // _WINDOW_STEP)
    rows = offsets_to_segment_ids(bounds)
    offsets = (np.arange(len(rows)) - bounds[rows]) * _WINDOW_STEP
    stops = np.minimum(
        words.bounds[rows] + offsets + _WINDOW_WORDS, words.bounds[rows + 1]
    )
    starts = np.maximum(stops - _WINDOW_WORDS, words.bounds[rows])
    data, starts, stops = words.data.tobytes(), words.gaps[starts], words.gaps[stops]
    batches = (
        pa.array(
            [data[a:b] for a, b in zip(starts[batch], stops[batch])], pa.large_string()
        )
        for batch in balanced_slices(stops - starts, KERNEL_BATCH_BYTES)
    )
    return batches, bounds


def _count_ngrams(texts: pa.Array, slot_mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row, slot and sublinear TF of each selected n-gram, and smoothed text lengths.

    Matching is case-insensitive, and ASCII punctuation is treated as whitespace.
    """
    words = Words.of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    bounds = np.flatnonzero(code_points == SPACE)[words.bounds]
    partial_counts = [
        np.unique(
            _ngram_keys(code_points, bounds, chunk_start, slot_mask), return_counts=True
        )
        for chunk_start in range(0, len(code_points), _CHARS_PER_BATCH)
    ]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys = keys[order[group_starts]]
    counts = np.add.reduceat(counts[order], group_starts)
    rows, slots = np.divmod(keys, 2**_SLOT_BITS)
    return rows, slots, 1 + np.log(counts), np.diff(words.bounds) + _SMOOTHING_WORDS


def _ngram_keys(
    code_points: np.ndarray, bounds: np.ndarray, chunk_start: int, slot_mask: np.ndarray
) -> np.ndarray:
    """Return a packed (row, slot) key for each selected n-gram that starts in the given chunk."""
    chunk = code_points[
        chunk_start : chunk_start + _CHARS_PER_BATCH + NGRAM_LENGTHS[-1]
    ]
    row_ids = offsets_to_segment_ids(np.clip(bounds - chunk_start, 0, _CHARS_PER_BATCH))
    hashes = np.zeros(len(chunk) + 1, np.uint32)
    keys = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + chunk[length - 1 :]) * _GOLDEN_RATIO
        if length in NGRAM_LENGTHS:
            slots = hashes[: len(row_ids)] >> (32 - _SLOT_BITS)
            starts = np.flatnonzero(slot_mask.take(slots))
            rows = row_ids[starts]
            within_text = chunk_start + starts + length - 1 <= bounds[rows + 1]
            keys.append((rows << _SLOT_BITS | slots[starts])[within_text])
    return np.concatenate(keys)


def _sum_class_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum per-word n-gram rates by slot and class within one partition."""
    rates = np.zeros((2, 2**_SLOT_BITS), np.int64)
    all_slots = np.ones(2**_SLOT_BITS, bool)
    for batch in batches:
        for totals, class_mask in zip(
            rates, (pc.invert(batch["toxic"]), batch["toxic"])
        ):
            for texts in iter_byte_batches(batch["text"].filter(class_mask)):
                rows, slots, tf, lengths = _count_ngrams(texts, all_slots)
                np.add.at(
                    totals, slots, np.ceil(_RATE_SCALE * tf / lengths[rows]).astype(int)
                )
    seen = np.flatnonzero(rates.any(axis=0))
    yield pa.record_batch(
        {"slot": seen, "clean": rates[0, seen], "toxic": rates[1, seen]}
    )


def _log_count_ratios(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic slots by likelihood-ratio statistic, and their log-count ratios."""
    sums = {label: F.sum(label) for label in ("clean", "toxic")}
    partials = sample.mapInArrow(_sum_class_rates, "slot long, clean long, toxic long")
    by_slot = partials.groupBy("slot").agg(
        *(total.alias(label) for label, total in sums.items())
    )
    with MaterializedFrame(by_slot, **sums) as rates:
        if not (rates["clean"] and rates["toxic"]):
            return np.zeros(0, np.int64), np.zeros(0)
        llr, smoothed = lit(0), {}
        for label in sums:
            observed, prior = col(label), rates[label] / (
                rates["clean"] + rates["toxic"]
            )
            expected = (col("clean") + col("toxic")) * prior
            llr += when(observed > 0, observed * log(observed / expected)).otherwise(0)
            smoothed[label] = observed / prior + _SMOOTHING
        ratio = log(smoothed["toxic"] / smoothed["clean"])
        top_slots = (
            rates.frame.filter(ratio > 0)
            .orderBy(llr.desc(), "slot")
            .limit(max_features)
        )
        selected = (
            top_slots.select("slot", ratio.alias("ratio")).toArrow().sort_by("slot")
        )
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _fit_weights(examples: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit logistic regression with an L2 penalty that shrinks weights towards a shared value."""
    features = examples["features"].combine_chunks()
    labels = examples["toxic"].to_numpy()
    indices, values = (field.to_numpy() for field in features.values.flatten())
    indices, bounds = indices.astype(np.intp), features.offsets.to_numpy()
    deltas = np.zeros(n_features)
    shared = np.zeros(1)
    bias = np.array([prior_log_odds(labels)])

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            sigmoid(segment_sums(values * (shared + deltas)[indices], bounds) + bias)
            - labels
        )
        grads = np.bincount(
            indices, values * np.repeat(errors, np.diff(bounds)), n_features
        )
        return [
            grads + _PENALTY * deltas,
            grads.sum() + _PENALTY * shared,
            errors.sum(),
        ]

    optimise_with_adam([deltas, shared, bias], compute_gradients, _STEPS, _RATE)
    return shared + deltas, float(bias[0])
