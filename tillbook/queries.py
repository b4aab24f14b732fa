"""Discover built-in queries: public functions that take `(spark, data_dir)` and return a DataFrame.

A query `name` may have a `name.sql` file next to its module. This is a reference implementation in simple
DuckDB SQL, not optimized for scale. It documents the query, and the tests check that their results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillbook import plans, streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            queries.update(
                (name, query)
                for name, query in members
                if query.__module__ == module.name
            )
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if its result is approximate, model-based or not fully specified."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
