"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fillscope.queries import (
    activity,
    archives,
    clusters,
    jobs,
    populations,
    rankings,
    signals,
    streams,
    traders,
)

_MODULES = (
    traders,
    rankings,
    populations,
    activity,
    signals,
    clusters,
    archives,
    jobs,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
