"""Recall evaluation for nearest-neighbour search against a ground-truth sample."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from warpweft.functions.numbers import hashed_uniform
from warpweft.plans.sizes import literal_frame


def sample_rows(rows: DataFrame, n_rows: int, count: int, seed: int) -> DataFrame:
    """Sample ``count`` of the ``n_rows`` rows deterministically, ordered by a hash of ``i``."""
    sample_key = hashed_uniform("i", seed=seed)
    # Pre-filter so that each task does not send its own ``count`` rows to the final merge.
    return (
        rows.filter(sample_key < (2 * count + 50) / max(n_rows, 1))
        .orderBy(sample_key)
        .limit(count)
    )


class RecallEvaluator:
    """Evaluate search results against the exact neighbours ``(i, j, v)`` of a fixed-size sample."""

    def __init__(self, ground_truth: DataFrame) -> None:
        thresholds = ground_truth.groupBy("i").agg(F.min("v"), F.count("*")).collect()
        self._possible = sum(n_neighbours for *_, n_neighbours in thresholds)
        self._bars = literal_frame(
            ground_truth.sparkSession, thresholds, "i long, bar double, partners long"
        )

    def recall(self, results: DataFrame) -> float:
        """Return the recall of ``results``, counting ties with a true neighbour as hits."""
        return self._hits(results).count() / self._possible if self._possible else 1.0

    def assured_recall(self, results: DataFrame) -> float:
        """Return a 99% lower confidence bound on recall, including rows outside the sample."""
        if not self._possible:
            return 1.0
        per_row = self._bars.join(self._hits(results).groupBy("i").count(), "i", "left")
        hits, n_neighbours = np.array(
            per_row.select("count", "partners").fillna(0).collect()
        ).T
        recall = hits.sum() / self._possible
        standard_error = np.linalg.norm(hits - recall * n_neighbours) / self._possible
        return recall - NormalDist().inv_cdf(0.99) * standard_error

    def _hits(self, results: DataFrame) -> DataFrame:
        return results.join(broadcast(self._bars), "i").filter(
            "v >= bar - 1e-10 * abs(bar)"
        )
