"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries import (
    audit,
    cleansing,
    dimensions,
    facts,
    files,
    models,
    quality,
    reports,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    files,
    cleansing,
    dimensions,
    facts,
    quality,
    audit,
    reports,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
