"""What the steps towards an approximate inverse move."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from warpweft.solvers.inverse import approximate_inverse


def make_mesh(side: int) -> np.ndarray:
    line = np.eye(side, k=1) + np.eye(side, k=-1)
    grid = np.kron(line, np.eye(side)) + np.kron(np.eye(side), line)
    return grid * np.random.default_rng(0).uniform(0.5, 1.5, grid.shape)


def measure_inverse_io_bytes(cluster, couplings: np.ndarray, dominance: float) -> int:
    system = np.diag(dominance * couplings.sum(axis=1)) - couplings
    found, moved = collect_with_io_bytes(
        cluster, lambda: approximate_inverse(from_numpy(cluster, system))
    )
    inverse = np.zeros_like(system)
    for i, j, v in found:
        inverse[i, j] += v
    assert len(found) == np.count_nonzero(inverse)
    assert np.abs(inverse @ system - np.eye(len(system))).sum(axis=1).max() <= 0.1
    return moved


def test_short_rows_are_not_shuffled_at_each_step(cluster):
    assert measure_inverse_io_bytes(cluster, make_mesh(30), dominance=1.6) < 5_000_000


def test_a_row_too_long_for_one_task_and_those_that_need_it_are_finished_too(cluster):
    couplings = make_mesh(34)
    couplings[0, 1:] += 0.01
    measure_inverse_io_bytes(cluster, couplings, dominance=4)
