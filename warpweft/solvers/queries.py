"""Queries that run the solvers on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.inputs import read_cells
from warpweft.operators.entries import assemble_vector
from warpweft.plans.lineage import new_checkpoint_path
from warpweft.solvers import balancing, eigen, inverse, linear, multigrid
from warpweft.sources.folders import writer_with_success_marker
from warpweft.sources.tables import read_entries, read_table
from warpweft.statements import MESH_CELLS_SQL, RIGHT_CELLS_SQL


def dominant_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant eigenpair of the mesh matrix's absolute values in 15 iterations."""
    return eigen.power_iteration(
        read_cells(spark, data_dir, "mesh_entries"), iterations=15
    )


DOMINANT_EIGENVECTOR_SQL = (
    f"""WITH s AS MATERIALIZED {MESH_CELLS_SQL},
    x0 AS MATERIALIZED (SELECT DISTINCT unnest([i, j]) AS i, 1 AS x FROM s)"""
    + "".join(f""", x{step + 1} AS MATERIALIZED (
        SELECT i, sqrt(coalesce(sum(y * y) OVER (), 0)) AS eigenvalue,
            coalesce(y / nullif(eigenvalue, 0), 0) AS x
        FROM x0 LEFT JOIN (
            SELECT s.i, sum(abs(v) * x) AS y FROM s JOIN x{step} p ON s.j = p.i GROUP BY s.i
        ) USING (i))""" for step in range(15))
    + " SELECT i, x, eigenvalue FROM x15"
)


def linear_system_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve the mesh system for the sparse right-hand side, pinning non-dominant rows to 0."""
    rhs = assemble_vector(read_table(spark, data_dir, "vector_entries"))
    return linear.solve_dominant(read_cells(spark, data_dir, "mesh_entries"), rhs, 1e-5)


def sparse_approximate_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a sparse approximate inverse of the mesh matrix (row tolerance 0.1)."""
    path = new_checkpoint_path(spark, "inverse")
    mesh = read_cells(spark, data_dir, "mesh_entries")
    writer_with_success_marker(
        inverse.approximate_inverse(mesh, tolerance=0.1)
    ).parquet(path)
    return read_entries(spark, path)


def matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the right operand's absolute values with ten Sinkhorn-Knopp iterations."""
    return balancing.balance(
        read_cells(spark, data_dir, "right_entries"), iterations=10
    )


MATRIX_BALANCING_SQL = (
    f"WITH b0 AS (SELECT i, j, abs(v) AS v FROM {RIGHT_CELLS_SQL} WHERE v <> 0)"
    + "".join(
        f", b{step + 1} AS (SELECT i, j, v / sum(v) OVER (PARTITION BY {axis}) AS v FROM b{step})"
        for step, axis in enumerate("ij" * 10)
    )
    + " SELECT i, j, v FROM b20"
)


def multigrid_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all multigrid levels of the mesh matrix, and return their cells."""
    path = new_checkpoint_path(spark, "hierarchy")
    multigrid.build_hierarchy(read_cells(spark, data_dir, "mesh_entries"), path)
    return multigrid.read_hierarchy(spark, path)
