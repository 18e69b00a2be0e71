"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from emberlake.queries import (
    audits,
    bronze,
    estimates,
    gold,
    history,
    lake,
    reports,
    silver,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    bronze,
    silver,
    gold,
    lake,
    history,
    audits,
    reports,
    estimates,
    streams,
    steps,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
