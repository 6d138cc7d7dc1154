"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries import (
    audits,
    dashboard,
    estimates,
    fleets,
    ingestion,
    layers,
    learning,
    steps,
    streams,
    warehouse,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    layers,
    warehouse,
    fleets,
    audits,
    dashboard,
    zones,
    streams,
    estimates,
    learning,
    steps,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
