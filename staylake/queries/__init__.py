"""Job entry points: functions of ``(spark, data_dir)`` that return a flat DataFrame.

``data_dir`` is a read-only data directory (see ``sources.catalog``). A job that modifies tables
runs on a scratch copy and returns what it wrote there.

Where a result can be expressed exactly, the ``<NAME>_SQL`` constant next to the function holds the
equivalent DuckDB query, over views named after the tables. The tests compare the two results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the query functions of all modules in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
