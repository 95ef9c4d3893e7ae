"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from math import isnan
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps Spark type names to their DuckDB equivalents.
SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float) and isnan(value):
        return "NaN"
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with NaN as a string and timestamps as naive UTC regardless of the local time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_plain, row)) for row in zip(*columns)]


def assert_rows(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected)
    counts = Counter(collect_rows(df))
    expected_counts = Counter(tuple(map(_plain, row)) for row in expected)
    unexpected = list((counts - expected_counts).elements())
    missing = list((expected_counts - counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:5]}\n{len(missing)} missing: {missing[:5]}"
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_rows(df, expected.fetchall())
