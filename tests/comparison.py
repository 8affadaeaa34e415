"""Helpers for order-insensitive row comparison and running DuckDB reference queries."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_multiset(table: pa.Table, columns: list[str]) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(zip(*[table[name].to_pylist() for name in columns]))


def diff_rows(actual: pa.Table, expected: pa.Table) -> dict:
    """Summarize column or row mismatches, returning an empty dict if the tables match."""
    if sorted(actual.column_names) != sorted(expected.column_names):
        return {
            "columns": actual.column_names,
            "expected columns": expected.column_names,
        }
    actual_counts = to_multiset(actual, actual.column_names)
    expected_counts = to_multiset(expected, actual.column_names)
    diffs = {
        "unexpected": actual_counts - expected_counts,
        "missing": expected_counts - actual_counts,
    }
    return {
        kind: (counts.total(), list(counts)[:3])
        for kind, counts in diffs.items()
        if counts
    }


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query, ignoring order."""
    assert not diff_rows(result.toArrow(), run_sql(sql, data_dir))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as tuples sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns])
    return sort_rows(records)


def sort_rows(records) -> list[tuple]:
    """Return the rows as tuples sorted with nulls first."""
    return sorted(
        map(tuple, records), key=lambda row: [(v is not None, v) for v in row]
    )
