"""Single-machine reference checks for queries whose expected result cannot be expressed in SQL.

Each ``check_<query>`` takes a DuckDB connection to the input tables and the query's result, and
asserts the query's guarantees. Checks for approximate queries return the measured quality metric.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
from duckdb import DuckDBPyConnection as Tables

from warpweft.statements import (
    CELL_PRODUCT_SQL,
    DENSE_CELLS_SQL,
    LEFT_CELLS_SQL,
    LEFT_ENTRIES_SQL,
    LINK_CELLS_SQL,
    LINKS_SQL,
    MESH_CELLS_SQL,
    RIGHT_CELLS_SQL,
    RIGHT_ENTRIES_SQL,
    finite_entries_sql,
    product_sql,
)


def dense(tables: Tables, cells_sql: str, square: bool = False) -> pd.DataFrame:
    """Pivot sparse cells into a dense matrix labelled by index, filling missing cells with zero."""
    matrix = (
        tables.sql(f"FROM {cells_sql}").df().pivot(index="i", columns="j", values="v")
    )
    if square:
        labels = matrix.index.union(matrix.columns)
        matrix = matrix.reindex(index=labels, columns=labels)
    return matrix.fillna(0.0)


def get_sorted_rows(result: pd.DataFrame) -> list[tuple]:
    return sorted(result.itertuples(index=False, name=None))


def _get_source_nodes(tables: Tables) -> list[int]:
    return [
        i for (i,) in tables.sql("SELECT i FROM index_info WHERE is_source").fetchall()
    ]


def _build_adjacency_sets(edges) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for i, j in edges:
        neighbours[i].add(j)
        neighbours[j].add(i)
    return neighbours


def _get_undirected_edges(tables: Tables) -> set[tuple[int, int]]:
    return set(
        tables.sql(f"SELECT least(i, j), greatest(i, j) FROM {LINKS_SQL}").fetchall()
    )


def _get_product_cells(tables: Tables) -> pd.Series:
    return tables.sql(f"FROM {CELL_PRODUCT_SQL}").df().set_index(["i", "j"]).v


def _singular_values(matrix: pd.DataFrame) -> np.ndarray:
    return np.linalg.svd(matrix.values, compute_uv=False)


def check_reproducible_gram_matrix(tables: Tables, result: pd.DataFrame) -> None:
    matrix = dense(tables, DENSE_CELLS_SQL)
    expected = [
        (i, j, float(sum(map(Fraction, matrix[i] * matrix[j]))))
        for i in matrix.columns
        for j in matrix.columns
        if i <= j
    ]
    assert [(i, j, v.hex()) for i, j, v in get_sorted_rows(result)] == [
        (i, j, v.hex()) for i, j, v in expected
    ]


def check_shortest_distances(tables: Tables, result: pd.DataFrame) -> None:
    out_edges = defaultdict(list)
    for i, j, v in tables.sql(
        f"FROM {finite_entries_sql('link_entries')} WHERE v > 0"
    ).fetchall():
        out_edges[i].append((j, v))
    distances = {}
    queue = sorted((0.0, source) for source in _get_source_nodes(tables))
    while queue:
        distance, i = heapq.heappop(queue)
        if i not in distances:
            distances[i] = distance
            for j, weight in out_edges[i]:
                heapq.heappush(queue, (distance + weight, j))
    assert get_sorted_rows(result) == sorted(distances.items())


def check_connected_components(tables: Tables, result: pd.DataFrame) -> None:
    neighbours = _build_adjacency_sets(_get_undirected_edges(tables))
    expected, visited = [], set()
    for root in sorted(neighbours):
        members, frontier = set(), {root} - visited
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[i] for i in frontier)) - members
        visited |= members
        expected += [(i, root, len(members)) for i in members]
    assert get_sorted_rows(result) == sorted(expected)


def compute_k_truss(edges: set[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
    while True:
        neighbours = _build_adjacency_sets(edges)
        support = {(i, j): len(neighbours[i] & neighbours[j]) for i, j in edges}
        edges = {edge for edge in edges if support[edge] >= k - 2}
        if len(edges) == len(support):
            return sorted((*edge, n) for edge, n in support.items())


def check_k_truss(tables: Tables, result: pd.DataFrame) -> None:
    assert get_sorted_rows(result) == compute_k_truss(_get_undirected_edges(tables), 4)


def check_betweenness_centrality(tables: Tables, result: pd.DataFrame) -> float:
    edges = np.array(tables.sql(f"SELECT i, j FROM {LINKS_SQL}").fetchall())
    nodes, endpoints = np.unique(edges, return_inverse=True)
    (src, dst), n = endpoints.reshape(-1, 2).T, len(nodes)
    expected = np.zeros(n)
    for source in range(n):
        n_paths = np.zeros(n)
        dependencies = np.zeros(n)
        levels = []
        n_paths[source] = 1
        while len(
            frontier_edges := np.flatnonzero((n_paths[src] > 0) & (n_paths[dst] == 0))
        ):
            np.add.at(n_paths, dst[frontier_edges], n_paths[src[frontier_edges]])
            levels.append((src[frontier_edges], dst[frontier_edges]))
        for pred, succ in reversed(levels[1:]):
            np.add.at(
                dependencies,
                pred,
                n_paths[pred] / n_paths[succ] * (1 + dependencies[succ]),
            )
        expected += dependencies / ((n - 1) * (n - 2))
    actual = result.sort_values("i")
    assert list(actual.i) == list(nodes) and not actual.score[expected == 0].any()
    assert math.isclose(
        actual.score.sum(), expected.sum(), rel_tol=0.1 if n > 1024 else 1e-9
    )
    max_scaled_error = (np.abs(actual.score - expected) / (0.01 + 0.2 * expected)).max()
    assert max_scaled_error <= 1
    return max_scaled_error


def check_personalized_pagerank(tables: Tables, result: pd.DataFrame) -> float:
    sources = _get_source_nodes(tables)
    weights = dense(tables, LINKS_SQL, square=True)
    labels = weights.index.union(sources)
    weights = weights.reindex(index=labels, columns=labels, fill_value=0.0)
    transitions = weights.div(weights.sum(axis=1), axis=0).fillna(0.0).values
    restart = np.array([labels == source for source in sources], dtype=float)
    mass, expected = restart, np.zeros_like(restart)
    for _ in range(120):
        expected += 0.15 * mass
        propagated = mass @ transitions
        mass = 0.85 * (
            propagated + restart * (mass.sum(axis=1) - propagated.sum(axis=1))[:, None]
        )
    actual = result.pivot(index="source_i", columns="i", values="score")
    actual = actual.reindex(index=sources, columns=labels).fillna(0.0).values
    assert np.count_nonzero(actual) == len(result) and (result.score >= 0.001).all()
    assert (expected[actual > 0] > 0).all()
    max_error = np.abs(actual - expected).max()
    assert max_error <= 0.01
    return max_error


def check_linear_system_solve(tables: Tables, result: pd.DataFrame) -> float:
    system = dense(tables, MESH_CELLS_SQL, square=True)
    b_sql = "SELECT i, sum(v) FROM vector_entries WHERE isfinite(v) AND i IS NOT NULL GROUP BY i"
    b = (
        pd.Series(dict(tables.sql(b_sql).fetchall()))
        .reindex(system.index, fill_value=0.0)
        .values
    )
    diagonal = np.abs(np.diag(system))
    free = diagonal > np.abs(system.values).sum(axis=1) - diagonal
    actual = result.sort_values("i")
    assert list(actual.i) == list(system.index)
    assert list(actual.pinned) == list(~free) and not actual.x[actual.pinned].any()
    residual = np.linalg.norm(
        (b - system.values @ actual.x.values)[free]
    ) / np.linalg.norm(b[free])
    assert residual <= 1e-5
    return residual


def check_sparse_approximate_inverse(tables: Tables, result: pd.DataFrame) -> float:
    system = dense(tables, MESH_CELLS_SQL, square=True)
    free = system.index[2 * np.abs(np.diag(system)) > system.abs().sum(axis=1)]
    system = system.loc[free, free].values
    inverse = result.pivot(index="i", columns="j", values="v").fillna(0.0)
    assert list(inverse.index) == list(inverse.columns) == list(free) and result.v.all()
    assert np.abs(inverse.values @ system - np.eye(len(free))).sum(axis=1).max() <= 0.1
    fill_ratio = len(result) / np.count_nonzero(system)
    assert fill_ratio <= 10
    return fill_ratio


def check_multigrid_hierarchy(tables: Tables, result: pd.DataFrame) -> list[int]:
    expected = (
        tables.sql(f"FROM {MESH_CELLS_SQL}").df().set_index(["i", "j"]).v.sort_index()
    )
    levels = [cells for _, cells in result.groupby("level")]
    assert sorted(set(result.level)) == list(range(len(levels))) and len(levels) > 1
    for cells in levels:
        actual = cells.set_index(["i", "j"]).v.sort_index()
        assert list(actual.index) == list(expected.index) and np.allclose(
            actual, expected
        )
        expected = cells.groupby(["block_i", "block_j"]).v.sum()
    assert (
        levels[-1].block_i.isna().all()
        and len(levels[-1].query("i != j and v != 0")) <= 200
    )
    sizes = [cells.i.nunique() for cells in levels]
    assert sizes == sorted(set(sizes), reverse=True) and sizes[1] < sizes[0] / 2
    return sizes


def check_product_size_estimate(tables: Tables, result: pd.DataFrame) -> float:
    product = product_sql(LEFT_ENTRIES_SQL, RIGHT_ENTRIES_SQL)
    expected = tables.sql(
        f"SELECT i, count(*) AS n FROM {product} GROUP BY i ORDER BY i"
    ).df()
    actual = result.sort_values("i").reset_index()
    assert list(actual.i) == list(expected.i) and (actual.est_cells >= 1).all()
    assert abs(actual.est_cells.sum() - expected.n.sum()) <= 0.1 * expected.n.sum()
    pass_rate = (
        (actual.est_cells - expected.n).abs() <= np.maximum(0.15 * expected.n, 2)
    ).mean()
    assert pass_rate >= 0.95
    return pass_rate


def check_product_norm_estimate(tables: Tables, result: pd.DataFrame) -> float:
    chain_sql = product_sql(
        LEFT_CELLS_SQL, product_sql(LINK_CELLS_SQL, RIGHT_CELLS_SQL)
    )
    [(expected,)] = tables.sql(f"SELECT sqrt(sum(v * v)) FROM {chain_sql}").fetchall()
    (actual,) = result.frobenius
    assert abs(actual - expected) <= 0.1 * expected
    return actual / expected


def check_row_random_projection(tables: Tables, result: pd.DataFrame) -> float:
    def compute_pass_rate(actual: np.ndarray, expected: np.ndarray) -> float:
        return np.isclose(
            np.sqrt(actual), np.sqrt(expected), rtol=0.25, atol=1e-6
        ).mean()

    def squared_distances(gram: np.ndarray) -> np.ndarray:
        return np.abs(gram.diagonal()[:, None] + gram.diagonal() - 2 * gram)

    matrix = dense(tables, LEFT_CELLS_SQL)
    actual = result.sort_values("i")
    sketches = np.stack(actual.sketch)
    assert list(actual.i) == list(matrix.index) and sketches.shape[1] == 64
    sketch_gram = sketches @ sketches.T
    exact_gram = matrix.values @ matrix.values.T
    pass_rate = min(
        compute_pass_rate(sketch_gram.diagonal(), exact_gram.diagonal()),
        compute_pass_rate(
            squared_distances(sketch_gram), squared_distances(exact_gram)
        ),
    )
    assert pass_rate >= 0.95
    return pass_rate


def check_approximate_product(tables: Tables, result: pd.DataFrame) -> float:
    expected = _get_product_cells(tables)
    actual = result.set_index(["i", "j"]).v
    assert actual.index.is_unique and actual.index.isin(expected.index).all()
    error = np.linalg.norm(expected.sub(actual, fill_value=0.0)) / np.linalg.norm(
        expected
    )
    cumulative_energy = np.cumsum(np.sort(expected.values**2))
    assert error <= 0.25 and len(actual) <= np.sum(
        cumulative_energy > 0.01 * cumulative_energy[-1]
    )
    return error


def check_product_heavy_cells(tables: Tables, result: pd.DataFrame) -> None:
    expected = _get_product_cells(tables)
    actual = result.set_index(["i", "j"]).v
    assert actual.index.is_unique and np.allclose(actual, expected[actual.index])
    assert np.allclose(
        sorted(actual.abs()), sorted(expected[expected != 0].abs())[-1000:]
    )


def check_product_value_quantiles(tables: Tables, result: pd.DataFrame) -> None:
    magnitudes = _get_product_cells(tables).abs()
    actual = result.sort_values("pct")
    assert (
        list(actual.pct) == [10, 25, 50, 75, 90, 99]
        and actual.magnitude.is_monotonic_increasing
    )
    for pct, magnitude, n_cells in get_sorted_rows(actual):
        assert n_cells == len(magnitudes)
        assert 100 * (magnitudes < magnitude).mean() <= pct + 0.5
        assert 100 * (magnitudes <= magnitude).mean() >= pct - 0.5


def _recall(scores: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> float:
    """Return recall@5 of the retrieved neighbours across all rows; -inf marks non-candidates."""
    fifth_best = np.sort(scores, axis=1)[:, -5:][:, 0]
    hits = scores[rows, cols] >= fifth_best[rows] - 1e-9
    return hits.sum() / np.minimum(np.isfinite(scores).sum(axis=1), 5).sum()


def check_approximate_top_inner_products(tables: Tables, result: pd.DataFrame) -> float:
    matrix = dense(tables, DENSE_CELLS_SQL)
    scores = matrix.values @ matrix.values.T
    np.fill_diagonal(scores, -np.inf)
    actual = result.sort_values(["i", "dot", "j"], ascending=[True, False, True])
    rows = matrix.index.get_indexer(actual.i)
    cols = matrix.index.get_indexer(actual.j)
    assert not actual.duplicated(["i", "j"]).any()
    assert list(actual.place) == list(range(1, min(len(matrix), 6))) * len(matrix)
    assert np.allclose(actual["dot"], scores[rows, cols], rtol=1e-9)
    recall = _recall(scores, rows, cols)
    assert recall >= 0.8
    return recall


def check_approximate_row_neighbours(tables: Tables, result: pd.DataFrame) -> float:
    matrix = dense(tables, f"(FROM {LEFT_CELLS_SQL} WHERE v <> 0)")
    gram = matrix.values @ matrix.values.T
    norms = np.sqrt(gram.diagonal())
    scores = np.where(gram > 0, gram / np.outer(norms, norms), -np.inf)
    np.fill_diagonal(scores, -np.inf)
    rows = matrix.index.get_indexer(result.i)
    cols = matrix.index.get_indexer(result.neighbour)
    assert (
        not result.duplicated(["i", "neighbour"]).any()
        and result.i.value_counts().max() <= 5
    )
    assert np.allclose(result.cosine, scores[rows, cols], rtol=1e-9)
    recall = _recall(scores, rows, cols)
    assert recall >= 0.8
    return recall


def check_truncated_svd(tables: Tables, result: pd.DataFrame) -> float:
    matrix = dense(tables, LEFT_CELLS_SQL)
    expected = _singular_values(matrix)
    expected = expected[expected > 1e-9 * expected[0]][:4]
    vectors = result.pivot(index="j", columns="component", values="loading")
    sigmas = (
        result[["component", "sigma"]].drop_duplicates().sort_values("component").sigma
    )
    assert list(vectors.index) == list(matrix.columns)
    assert (
        list(vectors.columns) == list(range(1, len(expected) + 1))
        and sigmas.is_monotonic_decreasing
    )
    assert np.allclose(
        vectors.values.T @ vectors.values, np.eye(len(expected)), atol=1e-4
    )
    assert np.allclose(
        np.linalg.norm(matrix.values @ vectors.values, axis=0), sigmas, rtol=0.02
    )
    max_relative_error = np.abs(sigmas.values / expected - 1).max()
    assert max_relative_error <= 0.02
    return max_relative_error


def check_principal_components(tables: Tables, result: pd.DataFrame) -> None:
    matrix = dense(tables, DENSE_CELLS_SQL)
    centred = matrix.values - matrix.values.mean(axis=0)
    _, sigmas, directions = np.linalg.svd(centred, full_matrices=False)
    assert len(result) == 3 * len(matrix)
    for component, actual in result.sort_values("i").groupby("component"):
        direction = directions[component - 1]
        direction = direction * np.sign(max(direction, key=abs))
        assert list(actual.i) == list(matrix.index)
        assert np.allclose(actual.score, centred @ direction, atol=1e-8)
        assert np.allclose(
            actual.variance, sigmas[component - 1] ** 2 / (len(matrix) - 1)
        )


def check_nonnegative_factorization(tables: Tables, result: pd.DataFrame) -> float:
    matrix = dense(tables, f"(FROM {LEFT_CELLS_SQL} WHERE v > 0)")
    w, h = (
        result[result.side == side].pivot(
            index="idx", columns="component", values="weight"
        )
        for side in ("row", "column")
    )
    assert list(w.index) == list(matrix.index) and list(h.index) == list(matrix.columns)
    assert (
        list(w.columns) == list(h.columns) == [1, 2, 3, 4]
        and (result.weight >= 0).all()
    )
    explained = np.sum(matrix.values**2) - np.sum(
        (matrix.values - w.values @ h.values.T) ** 2
    )
    ratio_to_svd = explained / np.sum(_singular_values(matrix)[:4] ** 2)
    assert ratio_to_svd >= 0.75
    return ratio_to_svd


def check_matrix_completion(tables: Tables, result: pd.DataFrame) -> float:
    cells = tables.sql(
        f"SELECT *, (i::HUGEINT + j) % 10 = 0 AS held FROM {LEFT_CELLS_SQL}"
    ).df()
    training = cells[~cells.held]
    assert get_sorted_rows(result[["i", "j", "actual"]]) == get_sorted_rows(
        cells[cells.held][["i", "j", "v"]]
    )
    assert np.isfinite(result.predicted).all()
    column_means = result.j.map(training.groupby("j").v.mean()).fillna(
        training.v.mean()
    )
    rmse_ratio = math.dist(result.predicted, result.actual) / math.dist(
        column_means, result.actual
    )
    assert rmse_ratio <= 0.85
    return rmse_ratio


def check_ridge_regression(tables: Tables, result: pd.DataFrame) -> float:
    training_sql = (
        f"(FROM {LEFT_CELLS_SQL} JOIN row_targets USING (i) WHERE isfinite(y))"
    )
    x = dense(tables, training_sql).values
    y = tables.sql(f"SELECT DISTINCT i, y FROM {training_sql} ORDER BY i").df().y.values
    counts = tables.sql(
        f"SELECT j, count(*) FROM {training_sql} GROUP BY j ORDER BY j"
    ).fetchall()
    assert get_sorted_rows(result[["j", "n_rows"]]) == counts

    def loss(weights: np.ndarray) -> float:
        return np.sum((y - x @ weights) ** 2) + np.sum(weights**2)

    optimal_weights = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    loss_ratio = loss(result.sort_values("j").weight.values) / loss(optimal_weights)
    assert loss_ratio <= 1.01
    return loss_ratio


def check_index_classification(tables: Tables, result: pd.DataFrame) -> float:
    info = tables.sql("FROM index_info").df().set_index("i")
    is_training = (info.fold == "train") & info.class_name.notna()
    predicted = result.set_index("i").predicted
    assert sorted(predicted.index) == sorted(info.index[~is_training])
    assert predicted.isin(info.class_name[is_training]).all()
    expected = info.class_name[info.fold == "test"].dropna()
    accuracy = (predicted[expected.index] == expected).mean()
    assert accuracy >= 0.7
    return accuracy


def check_spectral_clustering(tables: Tables, result: pd.DataFrame) -> float:
    edges = tables.sql(f"FROM {LINKS_SQL}").fetchall()
    cluster = dict(get_sorted_rows(result))
    assert sorted(result.i) == sorted(
        _build_adjacency_sets(_get_undirected_edges(tables))
    )
    assert set(result.cluster) <= set(range(8))
    volumes = Counter()
    for i, j, v in edges:
        volumes[cluster[i]] += v
        volumes[cluster[j]] += v
    coverage = (
        sum(2 * v for i, j, v in edges if cluster[i] == cluster[j]) / volumes.total()
    )
    modularity = coverage - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert modularity >= 0.3
    return modularity
