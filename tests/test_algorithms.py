"""Tests for properties of the iterative and approximate algorithms not covered by their table queries."""

from __future__ import annotations

from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests import brute_force
from tests.hard_cases import make_weakly_dominant_ring
from tests.odd_tables import write_tables
from tests.support import from_numpy, matrix, rows
from warpweft import multiply, transpose
from warpweft.analysis.columns import cooccurrence, cosine_neighbours
from warpweft.estimates.magnitudes import magnitude_quantiles
from warpweft.estimates.sketches import project_rows
from warpweft.estimates.sparse_neighbours import find_similar_rows
from warpweft.estimates.verification import find_wrong_rows
from warpweft.graphs.triangles import find_k_truss
from warpweft.learning import queries as learning
from warpweft.learning.completion import fit_factors
from warpweft.learning.nonnegative import factorize
from warpweft.plans.lineage import NotConvergedError, MaterializedFrame
from warpweft.plans.sizes import literal_frame
from warpweft.solvers.eigen import power_iteration
from warpweft.solvers.linear import solve_dominant
from warpweft.solvers.multigrid import build_hierarchy


@pytest.mark.parametrize("k", [3, 7])
def test_k_truss_matches_brute_force(spark, k):
    rng = np.random.default_rng(3)
    edges = {
        (i, j) for i, j in combinations(range(18), 2) if j < 8 or rng.random() < 0.45
    }
    actual = find_k_truss(matrix(spark, [(i, j, 1) for i, j in edges]), k)
    assert rows(actual) == brute_force.compute_k_truss(edges, k) != []


def test_k_truss_peeling_writes_only_removed_triangles(spark):
    grid_size = 6
    row_counts = []
    original_replace = MaterializedFrame.replace
    points = [(x, y) for x in range(grid_size) for y in range(grid_size)]
    adjacent_pairs = [
        (a, b)
        for a, b in combinations(points, 2)
        if {b[0] - a[0], b[1] - a[1]} <= {0, 1}
    ]
    edges = {(points.index(a), points.index(b)) for a, b in adjacent_pairs}
    edges.update(combinations(range(35, 55), 2))

    def replace_and_count(materialized, df, **metrics):
        original_replace(materialized, df, **metrics)
        row_counts.append(materialized.frame.count())

    with mock.patch.object(MaterializedFrame, "replace", replace_and_count):
        actual = find_k_truss(matrix(spark, [(i, j, 1) for i, j in edges]), 4)
    assert rows(actual) == brute_force.compute_k_truss(edges, 4)
    peeling_counts = row_counts[row_counts.index(0) :]
    assert (
        len(peeling_counts) > grid_size
        and max(peeling_counts) <= 8 * grid_size < max(row_counts) / 50
    )


@pytest.mark.parametrize("factor", [2.0**520, 2.0**-560])
def test_cosine_is_scale_invariant_when_squares_overflow_or_underflow(spark, factor):
    values = np.array([[1.0, 2, 3], [2, 1, 1], [5, 1, 2], [1, 0, 4]])
    unscaled, scaled = (
        from_numpy(spark, array) for array in (values, values * [1, factor, 1])
    )
    for search in (
        cosine_neighbours,
        lambda cells, count: find_similar_rows(transpose(cells), count),
    ):
        actual, expected = (
            np.array(rows(search(cells, 5))) for cells in (scaled, unscaled)
        )
        assert len(actual) == 6 and np.allclose(actual, expected, rtol=1e-12)


def test_long_rows_avoid_quadratic_self_join(spark):
    length = 30_000
    # Each row shares its last two columns with the next row.
    long_rows = spark.range(3 * length).selectExpr(
        f"id DIV {length} AS i", f"id - 2 * (id DIV {length}) AS j", "1D AS v"
    )
    with MaterializedFrame(long_rows) as materialized:
        shared_pairs = [(j, j + 1, 2, 1.0) for j in (length - 2, 2 * length - 4)]
        assert rows(cooccurrence(materialized.frame)) == shared_pairs
        nearest = rows(cosine_neighbours(materialized.frame, 1))
    assert len(nearest) == 3 * length - 4 and np.allclose(
        [cosine for *_, cosine in nearest], 1
    )
    assert [nearest[j][2] for j in (0, 9, length - 2, length + 9)] == [
        1,
        0,
        length - 1,
        length,
    ]


def test_columns_whose_terms_cancel_across_long_rows_are_not_neighbours(spark):
    values = np.zeros((4, 20))
    values[:3], values[:, 0] = [[1], [2], [3]], [-5, 7, -3, 11]
    values[:, 1:] *= np.arange(1, 20)
    actual = rows(cosine_neighbours(from_numpy(spark, values), 19))
    assert len(actual) == 19 * 18 and all(
        0 not in (j, neighbour) for j, _, neighbour, _ in actual
    )


def test_power_iteration_handles_large_and_zero_products(spark):
    assert rows(power_iteration(matrix(spark, "0,0,-1e100"), 15)) == [(0, 1.0, 1e100)]
    assert rows(power_iteration(matrix(spark, "0,1,2"), 15)) == [
        (0, 0.0, 0.0),
        (1, 0.0, 0.0),
    ]


def test_solver_raises_when_not_converged(spark):
    rhs = literal_frame(spark, [(0, 1.0)], "i long, v double")
    with pytest.raises(NotConvergedError):
        solve_dominant(matrix(spark, make_weakly_dominant_ring()), rhs, max_cycles=1)


def test_held_out_values_do_not_influence_predictions(spark, tmp_path_factory):
    def predict(held_out_value):
        grid = [(i, j) for i in range(9) for j in range(9)] + [(50, 50)]
        cells = [(i, j, i * j / 8 if (i + j) % 10 else held_out_value) for i, j in grid]
        data_dir = write_tables(
            tmp_path_factory.mktemp("cells"), {"left_entries": cells}
        )
        return rows(learning.matrix_completion(spark, data_dir).drop("actual"))

    assert np.allclose(predict(1.0), predict(1000.0), rtol=1e-9)


def test_quantiles_are_exact_for_small_inputs(spark):
    actual = magnitude_quantiles(matrix(spark, "0,0,0 0,1,-5 0,2,7"), [10, 50, 75])
    assert rows(actual) == [(10, 0.0, 3), (50, 5.0, 3), (75, 7.0, 3)]


def test_row_sketch_is_linear_and_independent_of_other_rows(spark):
    sketches = dict(
        project_rows(matrix(spark, "0,3,1 0,9,-2 1,3,2 1,9,-4 2,4,1"), 64).collect()
    )
    single_row_sketch = project_rows(matrix(spark, "5,9,-2 5,3,1"), 64).first().sketch
    assert sketches[0] == single_row_sketch and sketches[1] == [
        2 * value for value in single_row_sketch
    ]


def test_verification_flags_exactly_the_incorrect_rows(spark, either_plan):
    rng = np.random.default_rng(9)
    left = from_numpy(
        spark, rng.standard_normal((60, 30)) * 10.0 ** rng.integers(-3, 12, (60, 1))
    )
    right = from_numpy(spark, rng.standard_normal((30, 20)))
    cells = {(i, j): v for i, j, v in multiply(left, right).collect()}
    for i in range(20):
        perturbation = 1.1e-6 * (1 + max(abs(cells[i, j]) for j in range(20)))
        cells[i, i] += perturbation
        cells[i, (i + 1) % 20] -= perturbation
    candidate_product = [(i, j, v) for (i, j), v in cells.items() if i != 20] + [
        (99, 0, 1.0),
        (98, 0, 0.0),
    ]
    actual = find_wrong_rows(matrix(spark, candidate_product), left, right)
    assert rows(actual) == [(i,) for i in [*range(21), 99]]
