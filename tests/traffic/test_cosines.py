"""I/O volume tests for column cosine similarity search."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.analysis.columns import cosine_neighbours


def test_columns_are_ranked_without_reshuffling_dot_products(cluster):
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400KB")
    values = random_values((300, 600), 0.04)
    values[:, 0] = 1
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: cosine_neighbours(from_numpy(cluster, values), 3)
    )
    unit_columns = values / np.linalg.norm(values, axis=0)
    cosines = unit_columns.T @ unit_columns - np.eye(600)
    top_k = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, :3]
    expected = [
        (j, rank + 1, k, cosines[j, k]) for (j, rank), k in np.ndenumerate(top_k)
    ]
    assert np.allclose(actual, expected, rtol=1e-9)
    assert io_bytes < 1_700_000
