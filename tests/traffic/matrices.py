"""Generators for random operands large enough that product terms dominate any fixed overhead."""

from __future__ import annotations

import numpy as np


def random_values(shape: tuple[int, int], density: float, seed: int = 0) -> np.ndarray:
    """Return a matrix whose nonzeros are small positive integers, so sums are exact in any order."""
    rng = np.random.default_rng(seed)
    return rng.integers(1, 9, shape) * (rng.random(shape) < density).astype(float)


def grouped_values(shape: tuple[int, int], n_groups: int, density: float) -> np.ndarray:
    """Return a small-integer matrix with most nonzeros within randomly assigned index groups."""
    groups = np.random.default_rng(1).integers(n_groups, size=max(shape))
    is_same_group = np.equal.outer(groups[: shape[0]], groups[: shape[1]])
    intra_group, inter_group = (
        random_values(shape, d) for d in (density, density / n_groups / 10)
    )
    return np.where(is_same_group, intra_group, inter_group)
