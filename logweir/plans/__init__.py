"""Named queries: each runs one job or report on a directory of input tables and returns the result.

A query takes ``(spark, data_dir)``; any other parameters have defaults suited to the sample
dataset. Queries write their output to a new directory under ``spark.checkpoint.dir``, never to ``data_dir``.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

MODULES = (
    "ingestion",
    "streams",
    "upkeep",
    "monitoring",
    "searches",
    "investigation",
    "operations",
    "learning",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
