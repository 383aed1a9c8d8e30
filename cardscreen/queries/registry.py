"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import cardscreen.queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, folder)``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        cardscreen.queries.__path__, "cardscreen.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in vars(module).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "folder",
                ]:
                    queries[name] = function
    return queries
