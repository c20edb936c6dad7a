"""Predefined pipelines (plans) that run on a directory of landed tables.

Each plan takes a SparkSession and that directory, and returns a DataFrame. Any output is written
to a new directory under `spark.checkpoint.dir`; the input tables are never modified.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the plan functions in this package, keyed by name."""
    modules = (
        import_module(f".{module_info.name}", __name__)
        for module_info in iter_modules(__path__)
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and "data_dir" in inspect.signature(func).parameters
    }
