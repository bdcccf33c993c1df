"""Registry of built-in queries. A query takes a session and a raw zone directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "warehouse",
    "reports",
    "profiling",
    "quality",
    "incremental",
    "streaming",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return discover_queries(*(f"starmart.{package}" for package in _PACKAGES))


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
