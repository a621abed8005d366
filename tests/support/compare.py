"""Helpers for comparing results with a floating-point tolerance, ignoring row order."""

import math
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from promotide.sources.schemas import SCHEMAS


def index_by_key(df: DataFrame, *key_columns: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the given columns, which must form a unique key."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timezone-naive UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, list):
            return (2, [sort_key(element) for element in value])
        return (
            (0,)
            if value is None
            else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
        )

    normalized_rows = [
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in rows
    ]
    return sorted(normalized_rows, key=lambda row: [sort_key(cell) for cell in row])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _assert_same(
    columns: Sequence[str], actual: list[tuple], expected: list[tuple]
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        }
        assert not differences, f"in the row {actual_row[:5]}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_same(actual.columns, values(actual), values(expected))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names and rows match a DuckDB query on the same tables; return the row count."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        columns = list(result.columns)
        expected = _sort_rows(result.fetchall())
    assert actual.columns == columns
    _assert_same(columns, values(actual), expected)
    return len(expected)
