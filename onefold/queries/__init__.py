"""Built-in queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist tables also
take ``output``, the table store directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory defines the expected results for most queries.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "ingest",
    "stewardship",
    "quality",
    "changes",
    "tuning",
    "models",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries keyed by name, in module order."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
