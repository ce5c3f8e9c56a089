"""I/O volume tests for the sparsified matrix product."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.estimates.magnitudes import sparse_product


def test_sparse_product_stays_within_error_bound_and_io_budget(cluster):
    values = random_values((300, 300), 0.06) * 2.0 ** -(np.arange(300)[:, None] // 60)
    cells = from_numpy(cluster, values)
    residual = values @ values
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: sparse_product(cells, cells, 0.2)
    )
    for i, j, v in actual:
        assert v == residual[i, j]
        residual[i, j] = 0
    assert np.linalg.norm(residual) <= 0.2 * np.linalg.norm(values @ values)
    assert io_bytes < 1_000_000
