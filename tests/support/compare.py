"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from offblock.sources.tables import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            table_path = Path(data_dir, f"{table}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def list_files(directory: str | Path) -> set[Path]:
    """Recursively list all files in a directory."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def count_parquet_rows(files: set[Path]) -> int:
    """Return the total row count of the Parquet files, ignoring other file types."""
    return sum(
        pq.read_metadata(file).num_rows for file in files if file.suffix == ".parquet"
    )


def _approx_if_float(value):
    is_float = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True) if is_float else value


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(value) -> tuple:
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (0, value is None)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return sorted(
        table.to_pylist(), key=lambda row: [sort_key(value) for value in row.values()]
    )
