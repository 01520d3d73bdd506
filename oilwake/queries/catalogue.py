"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oilwake.queries import (
    indicators,
    ingestion,
    models,
    news,
    oil,
    prices,
    signals,
    streams,
    tables,
    universe,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    tables,
    universe,
    prices,
    indicators,
    signals,
    oil,
    news,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
