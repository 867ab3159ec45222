"""Builders for small test inputs. All IDs, names and statements in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from querytrail.clock import EPOCH, MILLISECOND, utc
from querytrail.schema import HISTORY_SCHEMA
from querytrail.sources.published import PUBLISHED_SCHEMA

TAGGED_HISTORY_SCHEMA = StructType(list(HISTORY_SCHEMA)).add("load_tag", "string")


def at(time: str | datetime | None) -> datetime | None:
    """Parse ``MM-DD`` or ``MM-DD hh:mm[:ss.ffffff]`` as a UTC timestamp in 2025. Non-strings pass through."""
    return utc(f"2025-{time}") if isinstance(time, str) else time


def ms(time: str | datetime | None) -> int | None:
    return None if time is None else (at(time) - EPOCH) // MILLISECOND


def stored(
    query_id: str | None,
    start: str | datetime | None,
    status: str | None = "FINISHED",
    **fields,
) -> dict:
    """Build a history table row."""
    return {
        "query_id": query_id,
        "query_start_time": at(start),
        "status": status,
        **fields,
    }


def make_published_record(
    query_id: str | None,
    start: str | None,
    status: str | None = "FINISHED",
    seen=None,
    **fields,
) -> dict:
    """Build a published record. ``seen`` defaults to the start time."""
    timestamps = {"query_start_time_ms": ms(start), "seen_at": at(seen or start)}
    return {"query_id": query_id, "status": status, **timestamps, **fields}


def make_arrow_table(schema: StructType | str, rows: list) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def history(spark: SparkSession, *rows: dict) -> DataFrame:
    has_load_tag = any("load_tag" in row for row in rows)
    return make_df(
        spark, TAGGED_HISTORY_SCHEMA if has_load_tag else HISTORY_SCHEMA, list(rows)
    )


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a published log DataFrame, assigning record IDs in input order."""
    return make_df(
        spark,
        PUBLISHED_SCHEMA,
        [{"record_id": record_id, **row} for record_id, row in enumerate(rows)],
    )


def values(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*[column.to_pylist() for column in table.columns]))


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
