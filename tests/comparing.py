"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from townmark.sources.schemas import SCHEMAS


def connect(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each existing input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(input_dir, f"{table_name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
    return conn


def _normalize_value(value):
    return float(f"{value:.10g}") if isinstance(value, float) else value


def _row_multiset(table: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and order match, and that rows match including duplicates."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"unexpected: {extra[:3]}, missing: {missing[:3]}"
