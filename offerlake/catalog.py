"""Registry of named queries: the public `(spark, data_dir)` functions in each package's `queries` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "collection",
    "staging",
    "history",
    "reports",
    "pricing",
    "feeds",
    "monitoring",
    "streaming",
    "matching",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Query]:
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
