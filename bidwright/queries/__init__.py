"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and typically read that
output back as their result. To control the output paths, call the jobs in `bidwright.plans` and
`bidwright.streaming` directly.

Each module has a companion `<module>_sql.py` with DuckDB SQL reference implementations of its
exact queries. The tests validate the Spark results against them.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "stages",
    "quality",
    "preparation",
    "modelling",
    "bidding",
    "projections",
    "history",
    "revisions",
    "streams",
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by function name."""
    modules = [import_module(f"{__name__}.{module_name}") for module_name in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
