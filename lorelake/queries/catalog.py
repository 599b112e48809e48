"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lorelake.queries import (
    conversations,
    documents,
    medallion,
    quality,
    relations,
    reporting,
    requests,
    retrieval,
)

QUERY_MODULES = (
    documents,
    medallion,
    relations,
    retrieval,
    requests,
    conversations,
    reporting,
    quality,
)


def discover_queries(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
