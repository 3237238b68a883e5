"""Helpers for comparing Spark and DuckDB query results, ignoring row order."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartwake.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalize_and_sort_rows(columns: list[str], rows: list) -> list[dict]:
    def normalize_value(value):
        return float(value) if isinstance(value, Decimal) else value

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_keys = [
            repr(value) for value in values if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in values if isinstance(value, float)]

    return sorted(
        (dict(zip(columns, map(normalize_value, row), strict=True)) for row in rows),
        key=sort_key,
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    result: DataFrame, expected: duckdb.DuckDBPyRelation | DataFrame
) -> None:
    assert result.columns == expected.columns
    actual_rows = _normalize_and_sort_rows(result.columns, result.collect())
    fetch = expected.collect if isinstance(expected, DataFrame) else expected.fetchall
    expected_rows = _normalize_and_sort_rows(expected.columns, fetch())
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) {differences} in {expected_row}"
    assert len(actual_rows) == len(expected_rows)
