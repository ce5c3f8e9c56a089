"""I/O volume tests for matrix chain multiplication."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.operators.algebra import multiply_chain


def test_chain_terms_are_shuffled_as_compressed_columns(cluster):
    factors = [random_values((200, 200), 0.04, seed) for seed in range(3)]
    chain = [from_numpy(cluster, values) for values in factors]
    actual, io_bytes = collect_with_io_bytes(cluster, lambda: multiply_chain(chain))
    assert actual == [
        (i, j, v) for (i, j), v in np.ndenumerate(np.linalg.multi_dot(factors)) if v
    ]
    assert io_bytes < 750_000
