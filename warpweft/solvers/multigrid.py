"""Setup phase of algebraic multigrid using plain aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, xxhash64

from warpweft.operators.algebra import coarsen
from warpweft.operators.entries import indices, add_transposed_entries
from warpweft.plans.lineage import NotConvergedError, MaterializedFrame, union_all
from warpweft.plans.skew import lookup, lookup_both_indices, with_totals
from warpweft.sources.folders import Folder, writer_with_success_marker
from warpweft.sources.tables import read_entries


def build_hierarchy(
    cells: DataFrame,
    path: str,
    strength_threshold: float = 0.25,
    max_coarse_couplings: int = 200,
    max_levels: int = 100,
) -> int:
    """Write a system matrix's multigrid hierarchy to ``path`` and return the number of levels.

    ``matrices/level=n`` holds the cells of level ``n``, where level 0 is the input matrix.
    ``aggregates/level=n`` maps each of its indices to a ``block``, an index of the next level.
    With that mapping as ``P``, the next matrix is ``P.T @ S @ P``, which preserves symmetry and
    the sum of all cells. Coarsening stops once at most ``max_coarse_couplings`` off-diagonal
    non-zeros remain, few enough for a direct solver. Only then is the success marker written.
    """
    spark = cells.sparkSession
    root = Folder(spark, path)
    root.require_absent()
    for level in range(max_levels):
        writer_with_success_marker(cells.select("i", "j", "v")).parquet(
            _matrix_path(path, level)
        )
        cells = read_entries(spark, _matrix_path(path, level))
        couplings = cells.filter("i <> j AND v <> 0")
        if couplings.count() <= max_coarse_couplings:
            root.mark_finished()
            return level + 1
        with MaterializedFrame(
            _find_strong_couplings(couplings, strength_threshold)
        ) as strong_couplings:
            blocks = _build_aggregates(
                indices(cells), strong_couplings.frame, seed=level
            )
            writer_with_success_marker(blocks).parquet(_blocks_path(path, level))
        cells = coarsen(cells, _read_blocks(spark, path, level))
    raise NotConvergedError(f"the matrix is not yet coarse after {max_levels} levels")


def read_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """Read the cells of all levels, each with its next-level coordinates ``(block_i, block_j)``."""
    if not Folder(spark, path).is_finished():
        raise FileNotFoundError(f"{path} does not hold a finished hierarchy")
    *fine_levels, coarsest_level = range(
        len(Folder(spark, f"{path}/matrices").finished_children())
    )

    def read_level(level: int) -> DataFrame:
        return read_entries(spark, _matrix_path(path, level)).withColumn(
            "level", lit(level)
        )

    level_dfs = [
        lookup_both_indices(read_level(level), _read_blocks(spark, path, level))
        for level in fine_levels
    ]
    null_block = lit(None).cast("long")
    level_dfs.append(
        read_level(coarsest_level).withColumns(
            {"block_i": null_block, "block_j": null_block}
        )
    )
    return union_all(level_dfs).select("level", "i", "j", "v", "block_i", "block_j")


def _matrix_path(path: str, level: int) -> str:
    return f"{path}/matrices/level={level}"


def _blocks_path(path: str, level: int) -> str:
    return f"{path}/aggregates/level={level}"


def _read_blocks(spark: SparkSession, path: str, level: int) -> DataFrame:
    return spark.read.schema("i long, block long").parquet(_blocks_path(path, level))


def _find_strong_couplings(couplings: DataFrame, threshold: float) -> DataFrame:
    """Return coupling magnitudes of at least ``threshold`` times the row maximum, symmetrized."""
    with_row_max = with_totals(
        couplings.withColumn("v", F.abs("v")), ["i"], peak=F.max("v")
    )
    return add_transposed_entries(
        with_row_max.filter(col("v") >= threshold * col("peak")).drop("peak")
    )


def _build_aggregates(
    unknowns: DataFrame, strong_couplings: DataFrame, seed: int
) -> DataFrame:
    """Group the indices into connected blocks, each identified by its root index.

    An index is a root if its hash is lower than those of all its strong neighbours, so no two
    roots are adjacent. Blocks then grow by two hops, with each index following its strongest
    coupling. The few remaining indices become singleton blocks.
    """

    def hash_index(index_col: str) -> Column:
        return xxhash64(lit(seed), index_col)

    root_flags = strong_couplings.groupBy("i").agg(
        bool_and(hash_index("i") < hash_index("j")).alias("is_root")
    )
    assignments = root_flags.filter("is_root").selectExpr("i", "i AS block")
    # Infinite-weight self-loops keep assigned indices in their current block.
    edges = strong_couplings.unionByName(
        root_flags.selectExpr("i", "i AS j", "double('Infinity') AS v")
    )
    for _ in range(2):
        candidates = lookup(
            edges, assignments.withColumnRenamed("i", "j"), ["j"], like=strong_couplings
        )
        assignments = candidates.groupBy("i").agg(
            F.max(struct("v", "block")).block.alias("block")
        )
    return unknowns.join(assignments, "i", "left").selectExpr(
        "i", "coalesce(block, i) AS block"
    )
