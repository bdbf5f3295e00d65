"""Helpers for comparing Spark results with DuckDB results or hand-computed rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in an in-process DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _spark_type(str(data_type)))
        for name, data_type in zip(expected.columns, expected.types)
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, expected.fetchall())


def sql_rows(sql: str, data_dir: str) -> list[dict]:
    """Run a query and return its rows as dicts keyed by column name."""
    result = run_sql(sql, data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
