"""Look up the built-in queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "jobs",
    "growth",
    "audits",
    "stores",
    "neighbors",
    "paths",
    "distances",
    "estimates",
    "structure",
    "degrees",
    "impact",
    "runs",
    "streams",
    "backtests",
    "words",
)


def get_queries(*topics: str) -> dict[str, Query]:
    """Return the public functions of the given query modules (all by default), keyed by name."""
    modules = (
        importlib.import_module(f"{__package__}.{topic}") for topic in topics or TOPICS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
