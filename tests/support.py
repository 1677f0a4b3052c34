"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import math
import os
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from modelmill.sources.tables import SCHEMAS, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(folder, table_name)).to_pylist()


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the standard tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
        )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_column(df: DataFrame, column: str, order_by: str = "id") -> list:
    return [value for _, value in rows(df, order_by, column)]


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` matches the DuckDB query's schema and rows, ignoring row order and floating-point error."""
    expected = duck(folder).sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 9))
    return (0,) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
