"""Helpers for comparing Spark and DuckDB results by column names, types and rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(raw_folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet dataset in the folder."""
    connection = duckdb.connect()
    for path in Path(raw_folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_matches_sql(df: DataFrame, sql: str, raw_folder: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(raw_folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
