"""Sort-based grouping and aggregation of NumPy columns within a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Columns = dict[str, np.ndarray]


def take(rows: Columns, indexer: np.ndarray) -> Columns:
    """Select rows by integer index or boolean mask."""
    return {name: column[indexer] for name, column in rows.items()}


def sort_by(rows: Columns, *keys: np.ndarray) -> Columns:
    """Stable-sort rows by ``keys`` in ascending order."""
    return take(rows, np.lexsort(keys[::-1]))


class Runs:
    """Runs of consecutive rows with equal values for all ``keys``."""

    def __init__(self, *keys: np.ndarray) -> None:
        self.is_first = np.ones(len(keys[0]), dtype=bool)
        self.is_first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
        self.starts = np.flatnonzero(self.is_first)
        self.number = np.cumsum(self.is_first) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` for each run, accumulating from +0.0."""
        return np.bincount(self.number, values).astype(float, copy=False)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return, for each row, the sum of ``values`` over its run."""
        return self.sums(values)[self.number]

    def places(self) -> np.ndarray:
        """Return the 1-based row number within each run."""
        return np.arange(1, len(self.number) + 1) - self.starts[self.number]


def sum_by(rows: Columns, keys: Sequence[str], values: Sequence[str]) -> Columns:
    """Sum ``values`` grouped and sorted by ``keys``. Other columns must be constant per key."""
    rows = sort_by(rows, *(rows[key] for key in keys))
    runs = Runs(*(rows[key] for key in keys))
    return take(rows, runs.starts) | {name: runs.sums(rows[name]) for name in values}
