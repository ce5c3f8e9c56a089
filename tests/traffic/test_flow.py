"""I/O volume tests for the expansion steps of Markov clustering."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.graphs.flow import markov_clusters


def test_expansion_and_inflation_run_per_row_block(cluster):
    weights = random_values((300, 300), 0.03) * (1 - np.eye(300))
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: markov_clusters(from_numpy(cluster, weights), 2)
    )
    flows = weights + np.eye(300)
    flows /= flows.sum(axis=1, keepdims=True)
    for _ in range(2):
        flows = (flows @ flows) ** 2
        flows *= np.round(flows / flows.max(axis=1, keepdims=True), 9) >= 0.01
        flows /= flows.sum(axis=1, keepdims=True)
    expected = np.column_stack(
        [range(300), flows.round(9).argmax(axis=1), flows.max(axis=1)]
    )
    assert np.allclose(actual, expected, rtol=1e-9)
    assert io_bytes < 4_500_000
