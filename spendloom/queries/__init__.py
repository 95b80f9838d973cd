"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads its tables from a data folder and runs an operator, model or job with the default
settings. Queries that write tables use a new folder under ``spark.checkpoint.dir``.

If a result can be expressed exactly in SQL, ``<query>.sql`` next to the query holds the DuckDB
equivalent. The library never runs that SQL; the tests compare the two results.
"""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that produces the same rows as ``query``, or ``None`` if there is none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def all_queries() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of the subpackages."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
