"""Find and refresh open queries. Incremental loads skip those outside the lookback window, leaving them stuck open."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, unix_micros

from querytrail.clock import MINUTE, utc
from querytrail.functions.fields import has_ended, is_open
from querytrail.functions.times import to_micros
from querytrail.operators.merge import update_matched_rows
from querytrail.operators.records import to_history_rows
from querytrail.operators.resume import lookback_start
from querytrail.scratch import materialize
from querytrail.sources.published import PublishedLog
from querytrail.tables import HistoryTable


def open_queries(history_df: DataFrame, now: datetime) -> DataFrame:
    """Return open queries with their age and whether an incremental load would still refresh them."""
    start = col("query_start_time")
    age_micros = unix_micros(lit(utc(now))) - unix_micros(start)
    return history_df.filter(is_open() & start.isNotNull()).select(
        "query_id",
        "status",
        start,
        "user_id",
        "warehouse_id",
        (start >= lookback_start(now)).alias("in_lookback"),
        floor(age_micros / to_micros(MINUTE)).alias("age_minutes"),
    )


def refresh_stuck(
    table: HistoryTable, source: PublishedLog, now: datetime
) -> DataFrame:
    """Overwrite each row that is open beyond the lookback with its ended state, if the source has one.

    Nothing is inserted, and only the periods of the refreshed rows are rewritten. Returns every such row
    as it is afterwards, with its ``old_status`` and whether it was ``refreshed``.
    """
    start = col("query_start_time")
    is_stuck = is_open() & start.isNotNull() & (start < lookback_start(now))
    stuck_df = (
        table.read()
        .filter(is_stuck)
        .withColumns({"old_status": col("status"), "old_start": start})
    )
    ended_df = to_history_rows(
        source.fetch_queries(stuck_df.select("query_id"), now).filter(has_ended())
    )
    merged_df = materialize(update_matched_rows(stuck_df, ended_df))
    merged_df = merged_df.withColumn("refreshed", col("merge_action") == "updated")

    starts_df = merged_df.filter("refreshed").select(
        explode(array("old_start", start)).alias("query_start_time")
    )
    if periods := table.periods_of(starts_df):
        unchanged_df = table.read_periods(periods).filter(~is_stuck)
        refreshed_df = table.only_periods(merged_df, periods).select(
            *unchanged_df.columns
        )
        table.overwrite_periods(unchanged_df.unionByName(refreshed_df), periods)
    return merged_df.drop("old_start", "merge_action")
