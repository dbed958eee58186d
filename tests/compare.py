"""Helpers for comparing a DataFrame with a DuckDB query by schema and rows, including duplicates."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "varchar", "timestamp_ntz": "timestamp", "int": "integer"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding doubles to 13 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.13g}")
        return value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(normalize(value) for value in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=str)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
    ] == [(name, dtype.lower()) for name, dtype, *_ in expected_schema]
    assert_same_rows(result, connection.execute(sql).fetchall())
