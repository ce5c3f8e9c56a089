"""Sparse matrix multiplication on Spark, and jobs built on top of it.

A matrix is an ordinary DataFrame of entries ``(i long, j long, v double)``.
"""

import sys

from pyspark import cloudpickle

from warpweft.jobs.files import multiply_files
from warpweft.operators.entries import as_entries, assemble, sum_cells, transpose
from warpweft.operators.product import multiply
from warpweft.sources.text import read_matrix, write_matrix

__all__ = [
    "as_entries",
    "assemble",
    "multiply",
    "multiply_files",
    "read_matrix",
    "sum_cells",
    "transpose",
    "write_matrix",
]

# Pickle the few NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
