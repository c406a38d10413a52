"""Compare Spark results with reference DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(query).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.collect()))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a small tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``query``."""
    duckdb_schema = run_sql(data_dir, f"DESCRIBE {query}")
    expected_dtypes = [(name, _SPARK_TYPES[dtype]) for name, dtype, *_ in duckdb_schema]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, run_sql(data_dir, query))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
