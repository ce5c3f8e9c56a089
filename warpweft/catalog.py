"""Registry of table queries by name, used by the CLI and by callers that run every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from warpweft.analysis import queries as analysis
from warpweft.estimates import queries as estimates
from warpweft.graphs import queries as graphs
from warpweft.jobs import queries as jobs
from warpweft.learning import queries as learning
from warpweft.operators import queries as operators
from warpweft.solvers import queries as solvers
from warpweft.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``; each takes a session and data directory."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


QUERIES = discover_queries(
    sources, operators, analysis, jobs, graphs, solvers, estimates, learning
)
