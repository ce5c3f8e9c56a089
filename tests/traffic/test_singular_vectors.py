"""I/O volume tests for subspace iteration."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import grouped_values, random_values
from warpweft.learning.decompositions import singular_vectors


def test_only_vector_blocks_are_shuffled_between_iterations(cluster):
    values = random_values((200, 150), 0.9)
    cells = from_numpy(cluster, values)
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: singular_vectors(cells, 1, spare_directions=1)
    )
    assert np.allclose(
        [sigma for _, _, sigma, _ in actual], [np.linalg.norm(values, 2)] * 150
    )
    assert io_bytes < 1_000_000


def test_vectors_are_shuffled_only_between_groups_of_sparse_matrix(cluster):
    values = grouped_values((3000, 1200), n_groups=60, density=0.4)
    values[:, :2] = random_values((3000, 2), 0.5) * [3, 2]
    cells = from_numpy(cluster, values)
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: singular_vectors(cells, 2)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(values.T @ values)
    _, _, sigmas, loadings = np.array(actual).T.reshape(4, 2, -1)
    assert np.allclose(sigmas.T, np.sqrt(eigenvalues[[-1, -2]]))
    assert np.allclose(
        np.abs(loadings @ eigenvectors[:, [-1, -2]]), np.eye(2), atol=1e-5
    )
    assert io_bytes < 2_500_000
