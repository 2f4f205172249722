"""Helpers for comparing a job's result with its reference SQL, executed in DuckDB."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from lumbung.session import run_in_parallel
from lumbung.sources.warehouse import Warehouse

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_stored_tables(spark: SparkSession, out_dir: str) -> dict[str, list[Row]]:
    """Collect the sorted rows of every table in a small warehouse's current release."""
    release = Warehouse(spark, out_dir).current()
    table_rows = run_in_parallel(
        spark, lambda table: release.read(table).collect(), release.tables
    )
    return {
        table: sorted(rows, key=_sort_key)
        for table, rows in zip(release.tables, table_rows)
    }


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the query's, and return the row count.

    If the query has a top-level ``ORDER BY`` (at the start of a line), row order must match too.
    Doubles are compared with a tolerance for rounding error.
    """
    with connect_duckdb(data_dir) as connection:
        sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert result_df.dtypes == expected_dtypes

    actual = list(map(tuple, result_df.collect()))
    if not re.search(r"^ORDER BY", sql, re.MULTILINE):
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return len(actual)


def _sort_key(row: tuple) -> list:
    return [
        (v is not None, _sort_key(v) if isinstance(v, list | tuple) else v) for v in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return got == wanted
