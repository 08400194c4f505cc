"""Helpers for comparing DataFrames with expected rows and reference SQL results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

# JSON columns are parsed before comparison, so formatting differences are ignored.
JSON_COLUMNS = {"json_text", "body", "document"}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, in a null-safe sort order that is robust to floating-point rounding."""

    def sort_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `sql`, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.dtypes == [
            (name, _spark_type(str(dtype)))
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = _normalize_rows(relation.fetchall(), df.columns)
    actual = _normalize_rows(df.collect(), df.columns)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _spark_type(dtype: str) -> str:
    dtype = dtype.lower()
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype)
    )


def _normalize_rows(rows: Iterable[Sequence], columns: Sequence[str]) -> list[tuple]:
    return sort_rows(
        [
            json.loads(value) if column in JSON_COLUMNS else value
            for column, value in zip(columns, row)
        ]
        for row in rows
    )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
