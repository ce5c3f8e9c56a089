"""I/O volume tests for multi-source personalised PageRank."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.graphs.walks import personalised_scores


def test_transition_matrix_is_not_reshuffled_each_iteration(cluster):
    weights = np.kron(np.eye(10), random_values((50, 50), 0.9) * (1 - np.eye(50)))
    weights[3] = 0
    edges = from_numpy(cluster, weights)
    sources = cluster.range(2, 4).toDF("i")
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: personalised_scores(edges, sources, damping=0.7)
    )
    transitions = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(500) - 0.7 * transitions)
    residual = visits / visits.sum(axis=1, keepdims=True)
    for source, i, score in actual:
        residual[source, i] -= score
    assert np.abs(residual[2:4]).max() <= 0.01
    assert io_bytes < 2_300_000
