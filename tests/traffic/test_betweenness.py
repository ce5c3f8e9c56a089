"""I/O volume and correctness tests for betweenness centrality on a graph with a hub node."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.graphs.betweenness import betweenness


def exact_scores(adjacency: np.ndarray) -> np.ndarray:
    n = len(adjacency)
    counts_by_depth = [np.eye(n)]
    while counts_by_depth[-1].any():
        counts_by_depth.append(
            (counts_by_depth[-1] @ adjacency) * (sum(counts_by_depth) == 0)
        )
    coefficients = np.zeros((n, n))
    scores = np.zeros(n)
    for path_counts in reversed(counts_by_depth[1:]):
        successor_sums = coefficients @ adjacency.T
        scores += (path_counts * successor_sums).sum(axis=0)
        coefficients = np.where(
            path_counts > 0, 1 / np.maximum(path_counts, 1) + successor_sums, 0
        )
    return scores / ((n - 1) * (n - 2))


def test_dependencies_propagate_only_along_shortest_path_edges(cluster):
    adjacency = np.sign(random_values((400, 400), 0.02))
    adjacency[:300, 7] = 1
    np.fill_diagonal(adjacency, 0)
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: betweenness(from_numpy(cluster, adjacency))
    )
    assert np.allclose(
        actual, list(enumerate(exact_scores(adjacency))), rtol=1e-9, atol=0
    )
    assert io_bytes < 10_000_000
