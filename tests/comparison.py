"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from viewlake.sources.dataset import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("set timezone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"create view {name} as from read_parquet('{files}')")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order. Floats use a tolerance because summation order can differ."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, names), _sorted_rows(expected, names)
    ):
        differences = {
            name: pair
            for name, *pair in zip(names, actual_row, expected_row)
            if not _values_equal(*pair)
        }
        assert not differences, f"{differences} in {actual_row}"


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    columns = [_column_values(name, table[name]) for name in names]
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def _column_values(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).to_pylist()
    if name == "extra":
        return [
            text and json.dumps(json.loads(text), sort_keys=True)
            for text in column.to_pylist()
        ]
    return column.to_pylist()


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
