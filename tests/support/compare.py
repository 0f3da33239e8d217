"""Helpers for comparing Spark results against DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(path_glob)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = actual_df.toArrow()
    assert _describe_column_types(actual) == _describe_column_types(expected)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows = _sorted_rows(actual, columns)
    expected_rows = _sorted_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            mismatches = {
                c: (a, b)
                for c, a, b in zip(columns, actual_row, expected_row)
                if not _values_match(a, b)
            }
            assert (
                not mismatches
            ), f"{mismatches} in {dict(zip(columns[:6], actual_row))}"
    assert len(actual_rows) == len(expected_rows)


def _describe_column_types(table: pa.Table) -> dict[str, str]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: describe_type(field.type) for field in table.schema}


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def normalize(value):
        return (
            value.timestamp().as_integer_ratio()
            if isinstance(value, datetime)
            else value
        )

    rows = zip(*(map(normalize, table[name].to_pylist()) for name in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b
