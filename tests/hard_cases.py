"""Adversarial test cases, each targeting one algorithm and given as a query and its tables."""

from __future__ import annotations

import numpy as np

from warpweft.estimates import queries as estimates
from warpweft.graphs import queries as graphs
from warpweft.learning import queries as learning
from warpweft.solvers import queries as solvers


def _to_entries(values: np.ndarray) -> list[tuple]:
    return [(int(i), int(j), float(values[i, j])) for i, j in zip(*np.nonzero(values))]


def make_weakly_dominant_ring(n: int = 12) -> list[tuple]:
    stencil = {-1: -0.5, 0: 2.001, 1: -1.5}
    return [(i, (i + offset) % n, v) for i in range(n) for offset, v in stencil.items()]


def connected_components_long_path():
    return graphs.connected_components, {
        "link_entries": [(i, i + 1, 1.0) for i in range(2000)]
    }


def shortest_distances_cheaper_multi_hop_path():
    direct_edges = [(0, j, 2.0 * j) for j in range(2, 14)]
    edges = direct_edges + [(i, i + 1, 1.0) for i in range(16)]
    info = [(0, None, True, None, None)]
    return graphs.shortest_distances, {"link_entries": edges, "index_info": info}


def personalized_pagerank_fanout_into_cycle():
    fanout = [edge for i in range(10, 4500) for edge in ((0, i, 1.0), (i, 1, 1.0))]
    cycle = [(1, 2, 1.0), (2, 1, 1.0)]
    info = [(0, None, True, None, None)]
    return graphs.personalized_pagerank, {
        "link_entries": fanout + cycle,
        "index_info": info,
    }


def linear_system_slow_convergence():
    ring = make_weakly_dominant_ring()
    rhs = [(i, 1.0 + i % 4) for i in range(12)]
    return solvers.linear_system_solve, {"mesh_entries": ring, "vector_entries": rhs}


def approximate_inverse_slow_convergence():
    return solvers.sparse_approximate_inverse, {
        "mesh_entries": make_weakly_dominant_ring()
    }


def betweenness_more_nodes_than_sources():
    hub_in_edges = [
        edge for i in range(10, 1300) for edge in ((i, i % 7, 1.0), (i, i % 3, 1.0))
    ]
    hub_out_edges = [(0, j, 1.0) for j in range(1, 300)]
    return graphs.betweenness_centrality, {"link_entries": hub_in_edges + hub_out_edges}


def truncated_svd_rank_two():
    rng = np.random.default_rng(4)
    values = rng.integers(-3, 4, (30, 2)) @ rng.integers(-3, 4, (2, 20))
    return learning.truncated_svd, {"left_entries": _to_entries(values)}


def truncated_svd_dominant_singular_value():
    values = np.random.default_rng(5).integers(-3, 4, (30, 20)).astype(float)
    values[0, 0] = 1e6
    return learning.truncated_svd, {"left_entries": _to_entries(values)}


def principal_components_large_mean():
    vectors = 1e6 + np.random.default_rng(6).standard_normal((50, 8)) * np.arange(1, 9)
    return learning.principal_components, {
        "dense_rows": list(enumerate(vectors.tolist()))
    }


def top_inner_products_equal_norms():
    vectors = np.random.default_rng(7).standard_normal((6000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tables = {"dense_rows": list(enumerate(vectors.tolist()))}
    return estimates.approximate_top_inner_products, tables


def top_inner_products_fewer_than_six_rows():
    vectors = [[1.0] * 8, [1.0] * 8, [-2.0] * 8]
    return estimates.approximate_top_inner_products, {
        "dense_rows": list(enumerate(vectors))
    }


def row_neighbours_all_columns_hot():
    values = np.random.default_rng(8).integers(-8, 9, (400, 4))
    return estimates.approximate_row_neighbours, {"left_entries": _to_entries(values)}


def row_neighbours_long_rows_without_dominant_cells():
    rng = np.random.default_rng(12)
    values = np.zeros((1500, 3000))
    for row in values:
        row[rng.choice(3000, 60, replace=False)] = rng.uniform(0.5, 1.5, 60)
    return estimates.approximate_row_neighbours, {"left_entries": _to_entries(values)}


def approximate_product_error_budget_exhausted_in_ties():
    left = [(i, 0, 1.0 if i < 1000 else 0.5) for i in range(1039)]
    right = [(0, j, 1.0) for j in range(1000)]
    return estimates.approximate_product, {"left_entries": left, "right_entries": right}


def approximate_product_cancellation_in_top_rows():
    cancelling_entries = [
        (i, k, v) for i in range(20) for k, v in ((0, 1e4), (1, -1e4))
    ]
    left = cancelling_entries + [(i, 0, 1.05**i / 1e4) for i in range(20, 200)]
    right = [(k, j, 1.0 + j) for k in range(2) for j in range(5)]
    return estimates.approximate_product, {"left_entries": left, "right_entries": right}


def approximate_product_prunes_equal_cells():
    left = [(i, 0, 1.0) for i in range(30)]
    right = [(0, j, 1.0) for j in range(30)]
    return estimates.approximate_product, {"left_entries": left, "right_entries": right}


def heavy_cells_in_low_ranked_rows():
    cancelling_entries = [
        (i, k, v) for i in range(1200) for k, v in ((0, 100.0), (1, -99.0))
    ]
    left = cancelling_entries + [(i, 0, i / 1000) for i in range(1500, 3000)]
    right = [(0, 0, 1.0), (1, 0, 1.0)]
    return estimates.product_heavy_cells, {"left_entries": left, "right_entries": right}


def make_tables_with_dominant_row(pattern: str) -> dict[str, list[tuple]]:
    """Build a left matrix whose row 0 fills all 400 columns; ``pattern`` selects the values."""
    rng = np.random.default_rng(11)
    values = np.zeros((460, 400))
    values[0] = rng.choice([-3, -1, 1, 2, 8], 400)
    if pattern == "equal":
        values[1:60, :200] = rng.integers(-4, 5, (59, 200)) * (
            rng.random((59, 200)) < 0.04
        )
    elif pattern == "nearly equal":
        values[60:] = np.diag(values[0] * (1 - np.arange(400) * 2.0**-42))
    elif pattern == "taken back":
        values[0], values[60:] = 1, np.diag(np.arange(400) / 8)
        values[1, :30], values[1, 399] = 0.125, -16
    return {"left_entries": _to_entries(values)}


def make_tables_with_multiple_dominant_rows(overlap: str) -> dict[str, list[tuple]]:
    """Build a 400-column left matrix with three dominant rows in the given ``overlap`` pattern."""
    rng = np.random.default_rng(13)
    values = np.zeros((60, 400))
    values[3:, :200] = rng.integers(-4, 5, (57, 200)) * (rng.random((57, 200)) < 0.04)
    if overlap == "slight":
        for row, start in zip(values, (0, 125, 250)):
            row[start : start + 150] = rng.choice([-3, -1, 1, 2, 8], 150)
    elif overlap == "identical":
        values[:3] = 1
    elif overlap == "unrelated values":
        values[:3] = rng.integers(-50, 50, (3, 400)) * (rng.random((3, 400)) < 0.7)
    return {"left_entries": _to_entries(values)}
