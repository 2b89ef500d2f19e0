"""Helpers for comparing Spark results with DuckDB results or expected rows defined in a test."""

from collections.abc import Iterable
from datetime import UTC, datetime
from math import isclose, isnan

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from readtrail.definitions import definition
from readtrail.sources.schema import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(data_dir: str, statement: str, *views: str) -> pa.Table:
    """Run a DuckDB statement on a data directory, with the given SQL definitions as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for view in views:
            connection.execute(f"CREATE VIEW {view} AS {definition(view)}")
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir: str, job_name: str) -> pa.Table:
    return run_sql(data_dir, definition(job_name))


def _normalise_nan(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and isnan(value) else value


def to_tuples(result: Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalise_nan, row)) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    """Assert that rows match one-to-one, with a float tolerance to allow for summation order."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
