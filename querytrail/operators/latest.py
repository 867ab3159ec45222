"""Deduplicate records to one row per query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, max_by, struct

from querytrail.functions.fields import status_rank
from querytrail.functions.quoting import quoted_name

PUBLICATION_ORDER = ("seen_at", "record_id")


def greatest_per_query(
    rows: DataFrame, order: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row by ``order`` (nulls lowest) for each non-null query_id, plus ``aggregates``.

    Uses map-side aggregation, so a query with millions of rows shuffles only one row per task.
    """
    row_struct = struct(
        *[quoted_name(name) for name in rows.columns if name != "query_id"]
    )
    deduplicated = (
        rows.filter(col("query_id").isNotNull())
        .groupBy("query_id")
        .agg(max_by(row_struct, struct(*order)).alias("_row"), *aggregates)
    )
    return deduplicated.select("query_id", "_row.*", *deduplicated.columns[2:])


def get_latest_published(records: DataFrame, *fields: str) -> DataFrame:
    """Return each query's latest published record. Pass ``fields`` to prune other columns from the scan and shuffle."""
    projected = (
        records.select("query_id", *PUBLICATION_ORDER, *fields) if fields else records
    )
    return greatest_per_query(projected, PUBLICATION_ORDER)


def progress_order(query_end_col: str, execution_end_col: str) -> list[Column | str]:
    """Return sort keys that order a query's states from least to most advanced, regardless of publication time."""
    return ["is_final", query_end_col, execution_end_col, status_rank(), "duration"]


def get_latest_state(records: DataFrame) -> DataFrame:
    """Return each query's most advanced record, with its distinct record count as ``versions``."""
    version_counts = records.groupBy("query_id").agg(
        count_distinct("record_id").alias("versions")
    )
    order = [*progress_order("query_end_time_ms", "execution_end_time_ms"), "record_id"]
    return greatest_per_query(records, order).join(version_counts, "query_id")
