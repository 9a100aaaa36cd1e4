"""Helpers for collecting and comparing query results."""

import math

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import INPUT_TABLES


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(
                spec.name
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(folder: str, statement: str) -> list[tuple]:
    return run_sql(folder, statement)[1]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (rows, expected)
    )
    for row, expected_row in zip(rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    columns, expected = run_sql(folder, statement)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_same_rows(actual, expected)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows
