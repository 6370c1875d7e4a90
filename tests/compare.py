"""Helpers for comparing Spark results with DuckDB query results and plain Python rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from journeykit.sources.catalog import SCHEMAS, input_path


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query in-process, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_path(str(data_dir), table)}'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Compare floats last, so that rounding errors cannot reorder rows that differ in other columns."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def table_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    actual_rows = sorted(table_rows(table), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or (
            len(row) == len(other) and all(map(_is_close, row, other))
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(actual, table_rows(expected))
