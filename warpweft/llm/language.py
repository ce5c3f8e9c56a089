"""Language identification with a byte-level convolutional network over every window of a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from warpweft.llm.batches import (
    apply_kernel,
    sizes_to_offsets,
    flatten_strings,
    offsets_to_segment_ids,
    concat_ranges,
)
from warpweft.llm.byte_network import (
    FILTERS_PER_WIDTH,
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
)
from warpweft.llm.documents import select_texts
from warpweft.llm.training import SampleLimits, optimise_with_adam, training_sample

UNDETERMINED = "und"
TRAINING_STEPS = 600

_TRAINING_WINDOWS, _RATE = 64, 0.02

# Sized so that the activations of one batch fit in the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained network and its language labels, in sorted order."""

    languages: Sequence[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability averaged over all bytes."""
        data, text_offsets = flatten_strings(texts)
        sizes = np.diff(text_offsets) * (_has_letter(texts) & bool(self.languages))
        n_windows = -(-sizes // WINDOW_BYTES)
        row_ids = offsets_to_segment_ids(sizes_to_offsets(n_windows))
        window_offsets = concat_ranges(np.zeros_like(sizes), n_windows) * WINDOW_BYTES
        weights = (
            np.minimum(sizes[row_ids] - window_offsets, WINDOW_BYTES) / sizes[row_ids]
        )
        # Shift the last window of a text back so that it is full length where possible.
        starts = text_offsets[row_ids] + np.minimum(
            window_offsets, np.maximum(sizes[row_ids] - WINDOW_BYTES, 0)
        )

        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(row_ids), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = extract_windows(
                data, starts[batch], text_offsets[row_ids[batch] + 1]
            )
            weighted_probs = self.network.probabilities(windows) * weights[batch, None]
            np.add.at(scores[:, 1:], row_ids[batch], weighted_probs)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        columns = {"lang_pred": predictions, "score": np.minimum(scores.max(axis=1), 1)}
        return pa.record_batch(columns).to_struct_array()


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    filters_per_width: int = FILTERS_PER_WIDTH,
    steps: int = TRAINING_STEPS,
) -> LanguageClassifier:
    """Train a classifier on random windows from a sample of the documents in ``labels``.

    Both the sample and each step's windows are balanced across languages. Texts without a
    letter are excluded. The defaults suit a handful of languages; for many, increase
    ``filters_per_width`` and ``steps``.
    """
    with training_sample(docs, labels, limits, balanced=True) as sample:
        examples = sample.withColumn("label", col("label").cast("string")).toArrow()
    examples = examples.filter(_has_letter(examples["text"]))
    examples = examples.sort_by([("label", "ascending"), ("rank", "ascending")])
    languages, class_starts, class_counts = np.unique(
        examples["label"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = flatten_strings(examples["text"].combine_chunks())
    rng = np.random.default_rng(0)
    network = ByteNetwork.initial(len(languages), rng, filters_per_width)

    def compute_gradients() -> list[np.ndarray]:
        classes = rng.integers(len(languages), size=_TRAINING_WINDOWS)
        row_ids = class_starts[classes] + rng.integers(class_counts[classes])
        # Truncate some windows to simulate the short texts seen at inference.
        lengths = rng.integers(1, 4 * WINDOW_BYTES, size=len(row_ids))
        max_starts = np.maximum(
            offsets[row_ids + 1] - np.minimum(lengths, WINDOW_BYTES), offsets[row_ids]
        )
        starts = rng.integers(offsets[row_ids], max_starts, endpoint=True)
        stops = np.minimum(starts + lengths, offsets[row_ids + 1])
        return network.gradients(extract_windows(data, starts, stops), classes)

    if len(languages) > 1:
        optimise_with_adam(network, compute_gradients, steps, _RATE)
    return LanguageClassifier(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, without a shuffle.

    A text that is null, empty or has no letters is labelled ``und`` with a score of 0, as is every
    text if the model has no languages. Ties resolve to the first language in sorted order.
    Duplicate rows and null ids are scored like any other row, other columns are ignored, and
    empty input returns no rows.
    """
    prediction = apply_kernel(
        model.predict, "lang_pred string, score double", col("text")
    )
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("best"))
        .select("doc_id", "best.*")
    )


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
