"""Registry of the queries that run on a data directory, keyed by name."""

from collections.abc import Callable
from functools import cache
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "models.queries",
    "feeds.queries",
    "plans.queries",
    "quality.queries",
    "reports.queries",
    "streaming.queries",
    "learning.queries",
    "steps.extraction",
    "steps.values",
    "steps.relations",
    "steps.storage",
)


@cache
def queries() -> dict[str, Query]:
    """Discover the public functions in the query modules annotated to return a DataFrame."""
    modules = [import_module(f"reelmart.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and signature(member).return_annotation is DataFrame
    }
