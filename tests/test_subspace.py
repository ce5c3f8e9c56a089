"""Tests for subspace iteration on a partitioned matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import matrix, rows
from warpweft.learning.decompositions import singular_vectors
from warpweft.operators.dense import random_block

pytestmark = pytest.mark.usefixtures("shuffled")


def block_to_numpy(block: list[tuple]) -> np.ndarray:
    return np.array([vec for _, vec in block])


@pytest.mark.parametrize("cells", ["", "0,0,0 1,2,0"], ids=["no cells", "zeros"])
def test_rank_zero_matrix_has_no_singular_vectors(spark, cells):
    assert rows(singular_vectors(matrix(spark, cells), 4)) == []
