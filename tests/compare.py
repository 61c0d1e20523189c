"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from bankmart.crosscheck import load_sql
from bankmart.sources.feeds import ALL_FEEDS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for feed in ALL_FEEDS:
        connection.execute(f"CREATE VIEW {feed.name} AS FROM '{feed.path(data_dir)}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables and return its rows."""
    return connect(data_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats approximately."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    unexpected = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    message = f"{len(unexpected)} unexpected: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"
    assert len(unexpected) == len(missing) and all(
        map(_rows_are_close, unexpected, missing)
    ), message


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named DuckDB query."""
    cursor = connect(data_dir).execute(load_sql(query_name))
    duckdb_types = (
        (column[0], str(column[1]).lower().replace(" ", ""))
        for column in cursor.description
    )
    expected_types = [
        (column, _SPARK_TYPES.get(dtype, dtype)) for column, dtype in duckdb_types
    ]
    assert (
        actual.dtypes == expected_types
    ), f"{actual.dtypes} should be {expected_types}"
    assert_same_rows(actual, cursor.fetchall())


def _non_float_sort_key(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _rows_are_close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
