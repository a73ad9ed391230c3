"""Every job as a ready-made function of a session and a folder of input tables, returning a DataFrame.

Those that write take a ``location``: a path or a ``Warehouse``. Without one they work in a new warehouse in the shared
checkpoint folder, which lasts until the application ends. The ``*_sql`` modules restate the results in
DuckDB's SQL, as an independent check.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

_QUERY_MODULES = "uploads ingestion extraction privacy health quality vectors triage learning streams".split()


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Every query, under the name of its function."""
    modules = [import_module(f"{__name__}.{area}") for area in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
