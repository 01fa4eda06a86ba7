"""Predefined queries that run every job and report on a directory of Parquet datasets. Each takes (spark, data_dir).

Each module has a companion ``_sql`` module that defines the expected results in DuckDB SQL for the tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "loading",
    "validation",
    "prices",
    "momentum",
    "portfolio",
    "research",
    "monitoring",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
