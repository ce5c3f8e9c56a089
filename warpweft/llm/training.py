"""Shared classifier training utilities: holdout split, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
)

from warpweft.functions.numbers import hashed_uniform
from warpweft.llm.documents import sanitized_text
from warpweft.plans.lineage import MaterializedFrame, materialize
from warpweft.plans.skew import lookup

N_FOLDS = 5

# The sample size is bounded, so a fixed partition count works on any cluster.
_SAMPLE_TASKS = 8

# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample.

    Texts over ``longest_text`` bytes are excluded because they would use too much of the budget.
    """

    rows: int = 20_000
    text_bytes: int = 2**26
    longest_text: int = 2**20


def is_held_out() -> Column:
    """Flag holdout rows: ``doc_id`` is null or its string CRC-32 is divisible by ``N_FOLDS``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return coalesce(fold == 0, lit(True))


def select_training_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` from ``label_col``, excluding the holdout fold."""
    return df.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


@contextmanager
def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    extra: Sequence[Column] = (),
    balanced: bool = False,
) -> Iterator[DataFrame]:
    """Yield a pseudorandom labelled sample with ``rank``, ``label``, ``text`` and ``extra``.

    ``labels`` must have ``doc_id`` and ``label``. Whole documents are selected in ``rank`` order
    until a limit is reached, so the sample is independent of input partitioning. With
    ``balanced``, classes are sampled in equal numbers until the minority classes are exhausted.

    Rows with a null id or label are dropped. Rows are deduplicated by id, keeping the maximum
    label and the lexicographically smallest text.
    """
    labelled = labels.select("doc_id", "label").dropna()
    if balanced:
        labelled = lookup(
            labelled, materialize(labelled.groupBy("label").count()), ["label"]
        )
    else:
        labelled = labelled.withColumn("count", lit(labelled.count()))
    # Rank approximates a row's position in its group, so filtering on it keeps the sort small.
    rank = hashed_uniform("doc_id", seed=0) * col("count")
    sampled_labels = (
        labelled.filter(rank < 2 * limits.rows + 50)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.min(rank).alias("rank"))
        .orderBy("rank")
        .limit(limits.rows)
    )
    examples = (
        docs.filter(coalesce(octet_length("text"), lit(0)) <= limits.longest_text)
        .select(
            "doc_id", struct(sanitized_text().alias("text"), *extra).alias("example")
        )
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("rank")
        .agg(F.min(struct("example.*", "label")).alias("example"))
        .select("rank", "example.*")
    )
    with MaterializedFrame(examples) as sample:
        sizes = np.array(
            sorted(sample.frame.select("rank", octet_length("text")).collect())
        )
        ranks, n_bytes = sizes.reshape(-1, 2).T
        max_rank = ranks[np.cumsum(n_bytes) <= limits.text_bytes].max(initial=-1)
        yield sample.frame.filter(col("rank") <= float(max_rank)).repartition(
            _SAMPLE_TASKS
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for param, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
