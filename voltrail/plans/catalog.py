"""Catalog of the built-in queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from voltrail.plans import (
    application,
    audits,
    battery,
    learning,
    messages,
    movement,
    status,
    sums,
    text,
)

_MODULES = (
    application,
    messages,
    status,
    sums,
    text,
    movement,
    battery,
    audits,
    learning,
)
_SQL_FOLDER = files("voltrail.plans") / "sql"
_SHARED_SQL = "shared_definitions.sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query with an exact result, keyed by query name.

    The statements expect views named after the tables. As an independent check, they favour readability over scalability.
    """
    return {
        path.name.removesuffix(".sql"): with_shared_definitions(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(_SQL_FOLDER.iterdir(), key=lambda path: path.name)
        if path.name != _SHARED_SQL
    }


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions (readings, status events, points, etc.) to a DuckDB statement."""
    shared_sql = (_SQL_FOLDER / _SHARED_SQL).read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"
