"""I/O volume and edge-case ordering tests for the top-k cells per product row."""

from __future__ import annotations

import numpy as np

from tests.support import from_numpy, matrix, rows, collect_with_io_bytes
from tests.traffic.matrices import random_values
from warpweft.analysis.cells import multiply_top_k_per_row


def test_top_k_per_row_shuffles_only_compressed_terms(cluster):
    values = random_values((300, 300), 0.06)
    cells = from_numpy(cluster, values)
    product = values @ values
    actual, io_bytes = collect_with_io_bytes(
        cluster, lambda: multiply_top_k_per_row(cells, cells, 5)
    )
    top_k = np.argsort(-product, axis=1, kind="stable")[:, :5]
    assert actual == [
        (i, rank + 1, j, product[i, j]) for (i, rank), j in np.ndenumerate(top_k)
    ]
    assert io_bytes < 500_000


def test_overflow_and_zero_cells_rank_the_same_with_and_without_broadcast(
    spark, cluster
):
    left = "0,0,1e200 0,1,-1e200"
    right = "0,1,-1e200 1,2,0 0,3,0 0,4,1e200 0,5,1e200 1,5,1e200 0,6,1"
    actual, expected = (
        rows(multiply_top_k_per_row(matrix(session, left), matrix(session, right), 9))
        for session in (cluster, spark)
    )
    assert repr(actual) == repr(expected) and [j for _, _, j, _ in actual] == [
        5,
        4,
        6,
        2,
        3,
        1,
    ]
