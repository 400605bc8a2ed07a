"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import (
    application,
    archive,
    goods,
    ingest,
    monitors,
    predictions,
    rankings,
    reconciliation,
    service_quality,
    stores,
    topics,
    totals,
)

_MODULES = (
    application,
    archive,
    goods,
    ingest,
    monitors,
    predictions,
    rankings,
    reconciliation,
    service_quality,
    stores,
    topics,
    totals,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def sql_of(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
