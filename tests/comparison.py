"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-8


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared within ``TOLERANCE``, and NaN equals only NaN.
    """
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot swap rows that otherwise differ."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], float_values


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted
