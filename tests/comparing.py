"""Compare a DataFrame with the result of a DuckDB query over the same snapshot."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect(data_dir: Path | str):
    """Open a DuckDB connection in UTC and register a view for each table in the snapshot."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match the SQL result, counting duplicates and ignoring row order."""
    actual, expected = result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    assert actual.num_rows == expected.num_rows
    for name in float_cols:
        approx_values = [
            None if x is None else pytest.approx(x, rel=1e-9)
            for x in expected[name].to_pylist()
        ]
        assert actual[name].to_pylist() == approx_values, name
