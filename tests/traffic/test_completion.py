"""I/O volume tests for matrix completion iterations."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.learning.completion import fit_factors, predict


def test_shuffles_factor_vectors_instead_of_outer_products(cluster, tmp_path):
    is_observed = random_values((600, 600), 0.02) > 0
    is_observed[:, 0] = True
    values = np.outer(*np.random.default_rng(1).uniform(1, 3, (2, 600))) * is_observed
    cells = from_numpy(cluster, values)

    def fit_and_predict():
        fit_factors(cells, f"{tmp_path}/factors", rank=8, tolerance=0.5)
        return predict(cells, f"{tmp_path}/factors")

    results, io_bytes = collect_with_io_bytes(cluster, fit_and_predict)
    *_, actual, predicted = np.transpose(results)
    assert np.sqrt(np.mean((predicted - actual) ** 2)) < 0.2 * np.std(actual)
    assert io_bytes < 3_000_000
