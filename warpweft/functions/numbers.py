"""Scalar expressions on doubles, and random numbers that are deterministic across task retries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def to_fixed_point(value: Column) -> Column:
    """Convert a non-negative value to a fixed-point integer with nine decimal places.

    Comparing these prevents rounding error from summation order from breaking ties.
    """
    return floor(value * 1e9 + 0.5)


def hashed_uniform(*keys: Column | str, seed: int | str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) determined by ``keys`` and ``seed``."""
    return shiftrightunsigned(xxhash64(*keys, lit(seed)), 11) / float(2**53)


def hashed_signs(key: str, count: int, seed: int) -> list[str]:
    """Build SQL for ``count`` independent random signs from the ``key`` column, 64 per hash."""
    return [
        f"(1 - 2 * getbit(xxhash64({key}, {seed}, {index // 64}), {index % 64}))"
        for index in range(count)
    ]
