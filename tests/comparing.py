"""Helpers for comparing Spark query results with DuckDB reference results."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from afterclick.plain_sql import with_shared_ctes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a query in in-process DuckDB against the tables in ``data_dir`` and the shared CTEs."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(with_shared_ctes(sql))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, allowing a small relative tolerance for doubles."""
    expected = run_duckdb(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = sort_rows(actual_df)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"only in one: {list(set(actual_rows) ^ set(expected_rows))[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Map each part file under a directory to its contents, for checking that a job did not modify them."""
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("part-*")
        if path.is_file()
    }


def read_exported_text(directory: Path | str) -> str:
    """Return the concatenated text of all part files under a directory."""
    return b"".join(read_data_files(directory).values()).decode()
