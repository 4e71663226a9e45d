"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

NAN, INF = float("nan"), float("inf")


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (1, value)


def _values_equal(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_sorted_rows(table, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, optionally selecting DataFrame columns."""
    if not isinstance(table, pa.Table):
        table = (table.select(*columns) if columns else table).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(actual, expected):
    """Assert that rows are equal, ignoring order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        (
            sorted(rows, key=_sort_key)
            if isinstance(rows, list)
            else collect_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet files in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    expected = run_sql(query, data_dir)
    assert df.dtypes == [
        (f.name, from_arrow_type(f.type).simpleString()) for f in expected.schema
    ]
    assert_rows_equal(df, expected)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
