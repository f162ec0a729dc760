"""Compare Spark results with expected rows, or with a DuckDB query over the same snapshot."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a snapshot."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples. Floats are compared last so that rounding error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in sort_rows(df.select(column))]


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB query against a snapshot and return its rows."""
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert left == right or all(
            _close(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df, expected.fetchall())


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
