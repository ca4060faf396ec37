"""Registry of built-in queries: every public function of a ``queries`` module, called as ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "weather",
    "warehouse",
    "plans",
    "quality",
    "cube",
    "analytics",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"flightmart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
