"""I/O volume tests for the probe vectors used in Frobenius norm estimation."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.estimates.sketches import estimate_frobenius
from warpweft.plans.sizes import literal_frame


def test_probe_vectors_are_shuffled_as_compressed_columns(cluster):
    factors = [random_values((600, 600), 0.01, seed) for seed in range(3)]
    chain = [from_numpy(cluster, values) for values in factors]
    [(norm,)], io_bytes = collect_with_io_bytes(
        cluster,
        lambda: literal_frame(cluster, [(estimate_frobenius(chain),)], "norm double"),
    )
    assert np.isclose(norm, np.linalg.norm(np.linalg.multi_dot(factors)), rtol=0.1)
    assert io_bytes < 1_150_000
