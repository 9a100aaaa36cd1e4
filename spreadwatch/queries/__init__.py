"""Named queries that expose every report and job as a function of a session and data directory.

The directory is either a lake or a set of exports named ``<table>.parquet``. Queries never
modify it. A query that wraps a job runs it in a sandbox lake initialized from the directory's
tables, and returns the job's output.

``sql/`` holds reference implementations of most queries in plain DuckDB SQL, not tuned for
scale. Where a result is approximate or not fully specified, a differently named file covers the
exact part. The tests validate the queries against these files.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from spreadwatch.queries import (
    health,
    layers,
    models,
    monitor,
    series,
    spreads,
    streams,
)

_SHARED_VIEWS_NAME = "shared_views"


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in (layers, monitor, spreads, series, health, streams, models)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    entries = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to a DuckDB statement."""
    return f"{_load_sql_files()[_SHARED_VIEWS_NAME]}SELECT * FROM (\n{statement}\n)"


def sql_statement(name: str) -> str:
    """Load a ``sql/`` file as a complete statement that reads views named after the tables."""
    return prepend_shared_views(_load_sql_files()[name])


def sql_statements() -> dict[str, str]:
    """Return the SQL statements that reproduce a query's full result, keyed by query name."""
    return {
        name: sql_statement(name) for name in catalog() if name in _load_sql_files()
    }
