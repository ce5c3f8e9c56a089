"""Task-local initial iterations of the approximate inverse, which avoid shuffling its rows.

An inverse row has far more entries than a system row and depends only on nearby system rows.
Neighbouring rows are therefore co-located in one task, and the system rows they need are
shuffled to that task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr, lit, pmod, xxhash64

from warpweft.functions.runs import Columns, Runs, sort_by, sum_by, take
from warpweft.plans.bands import BAND, apply_in_bands, assign_band
from warpweft.plans.lineage import (
    CompressedMaterializedFrame,
    MaterializedFrame,
    materialize,
    union_all,
)
from warpweft.plans.sizes import partitions_for_entries
from warpweft.plans.skew import RepeatedLookup, with_totals

# Terms per row and step: the estimate used to size tasks, and the limit for solving a row locally.
_USUAL_TERMS, _MOST_TERMS = 256, 1024

# Co-locate rows with the same minimum index hash within _HOPS hops, up to _ROWS_TOGETHER per group.
_HOPS, _ROWS_TOGETHER = 4, 256

_CELL_COLUMNS = ("i", "j", "x", "r")
_SCHEMA = "i long, j long, x double, r double, home long, is_own double"


def solve_rows_locally(
    initial: DataFrame, bar: float, worth_a_cell: float, steps: int
) -> DataFrame:
    """Return the cells ``(i, j, x, r)`` of the short rows that converge within ``steps``.

    ``bar`` is the error tolerance per row. ``worth_a_cell`` is the fill-in threshold, relative to
    the row's mean absolute residual.

    If a task is missing a row of ``initial``, it requests all dependencies of its blocked rows and
    restarts them in the next pass. Long or slowly converging rows are left to the caller.
    """
    with_stats = with_totals(initial, ["i"], length=count("*"), mean=avg(F.abs("r")))
    # For long rows, keep only the diagonal cell so that tasks can still read the row length.
    filtered = with_stats.filter(f"length <= {_MOST_TERMS} OR i = j")
    solve_band = partial(_solve_band, bar=bar, worth_a_cell=worth_a_cell, steps=steps)
    converged_dfs = [initial.limit(0)]
    with (
        MaterializedFrame(filtered, n_rows=expr("count_if(i = j)")) as short_rows,
        RepeatedLookup(short_rows.frame, ["i"]) as system,
    ):
        n_bands = partitions_for_entries(
            initial.sparkSession, short_rows["n_rows"] * _USUAL_TERMS
        )
        requests = _assign_home_bands(
            short_rows.frame.filter("i = j").select("i"), system, n_bands
        )
        for _ in range(steps + 1):
            fetched = system.join(requests).withColumn(BAND, col("home"))
            result = CompressedMaterializedFrame(
                apply_in_bands(solve_band, _SCHEMA, n_bands, fetched),
                n_wanted=count("home"),
            )
            converged_dfs.append(
                result.frame.filter("home IS NULL").select(*_CELL_COLUMNS)
            )
            if not result["n_wanted"]:
                break
            requests = result.frame.filter("home IS NOT NULL").select(
                "i", "home", "is_own"
            )
    return union_all(converged_dfs)


def _assign_home_bands(
    rows: DataFrame, system: RepeatedLookup, n_bands: int
) -> DataFrame:
    """Assign each row to a ``home`` band. This only affects duplicate fetches, not the result."""
    labels = rows.withColumn("label", xxhash64("i"))
    for _ in range(_HOPS):
        labels = system.join(labels).groupBy("j").agg(F.min("label")).toDF("i", "label")
    with_counts = with_totals(materialize(labels), ["label"], n=count("*"))
    salt = pmod(xxhash64("i"), ceil(col("n") / _ROWS_TOGETHER))
    home_band = assign_band(n_bands, "label", salt)
    return with_counts.select("i", home_band, lit(1.0)).toDF("i", "home", "is_own")


def _solve_band(
    system: Columns, bar: float, worth_a_cell: float, steps: int
) -> Iterator[Columns]:
    """Yield the band's converged rows, then requests for the system rows its blocked rows need."""
    system = sort_by(system, system["i"], system["j"])
    is_owned = (system["is_own"] > 0) & (system["length"] <= _MOST_TERMS)
    rows = take({name: system[name] for name in _CELL_COLUMNS}, is_owned)
    dependencies = []
    for step in range(steps + 1):
        runs = Runs(rows["i"])
        abs_residual = np.abs(rows["r"])
        error = runs.totals(abs_residual)
        yield take(rows, error <= bar)

        mean = (
            error / runs.totals(np.ones_like(abs_residual))
            if step
            else system["mean"][is_owned]
        )
        is_selected = (rows["x"] != 0) | (abs_residual >= worth_a_cell * mean)
        offsets = np.searchsorted(system["i"], rows["j"]).clip(max=len(system["i"]) - 1)
        is_local = system["i"][offsets] == rows["j"]
        n_terms = np.where(
            is_selected & is_local & (abs_residual > 0), system["length"][offsets], 0
        )
        is_active = (
            (error > bar) & (runs.totals(n_terms + 1) <= _MOST_TERMS) & (step < steps)
        )
        is_blocked = runs.totals(is_selected & ~is_local) > 0
        dependencies.append(
            take(
                rows, is_active & is_blocked & (is_selected | (rows["i"] == rows["j"]))
            )
        )
        is_ready = is_active & ~is_blocked
        rows = _correct_residuals(
            take(rows, is_ready), system, offsets[is_ready], n_terms[is_ready]
        )
    i, j = (np.concatenate([cells[name] for cells in dependencies]) for name in "ij")
    requests = sum_by({"i": j, "is_own": i == j}, ["i"], ["is_own"])
    yield requests | {"home": np.full_like(requests["i"], system["home"][0])}


def _correct_residuals(
    rows: Columns, system: Columns, offsets: np.ndarray, n_terms: np.ndarray
) -> Columns:
    """Replace each residual with its value times the ``n_terms`` system cells at its offset."""
    cell_idx = np.repeat(np.arange(len(n_terms)), n_terms)
    system_idx = offsets[cell_idx] + Runs(cell_idx).places() - 1
    multiplier = rows["r"][cell_idx]
    parts = {
        "i": (rows["i"], rows["i"][cell_idx]),
        "j": (rows["j"], system["j"][system_idx]),
        "x": (rows["x"], multiplier * system["x"][system_idx]),
        "r": (
            np.where(n_terms > 0, 0.0, rows["r"]),
            multiplier * system["r"][system_idx],
        ),
    }
    terms = {name: np.concatenate(arrays) for name, arrays in parts.items()}
    return sum_by(terms, ["i", "j"], ["x", "r"])
