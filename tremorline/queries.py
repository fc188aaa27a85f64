"""Discover the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tremorline import plans, streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the batch and streaming functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__code__.co_varnames[:2] == ("spark", "data_dir")
    }
