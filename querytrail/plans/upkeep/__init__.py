"""Maintenance plans for the query history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from querytrail.audits.stored import compute_daily_control_totals
from querytrail.clock import utc
from querytrail.operators.latest import get_latest_published
from querytrail.operators.records import to_history_rows
from querytrail.plans.common import (
    LAST_LOAD,
    MAIN_COLUMNS,
    NOW,
    with_map_entries,
    make_temp_target,
    copy_history_table,
)
from querytrail.schema import RECORD_FIELDS
from querytrail.sources.published import PublishedLog
from querytrail.sources.snapshot import Snapshot
from querytrail.tables import HistoryTable
from querytrail.upkeep import stuck
from querytrail.upkeep.catch_up import catch_up
from querytrail.upkeep.duplicates import repair_duplicates
from querytrail.upkeep.erasure import erase_departed
from querytrail.upkeep.retention import archive_before, get_archive_table
from querytrail.upkeep.rollup import DailyRollup


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as many small, overlapping files, compact them, and return the daily control totals."""
    history_df = Snapshot(spark, data_dir).history_with_extra_columns
    repartitioned_df = history_df.repartition(max(4, history_df.rdd.getNumPartitions()))
    table = HistoryTable.from_rows(
        repartitioned_df, make_temp_target(spark), shuffle=False
    )
    table.compact()
    return compute_daily_control_totals(table.read())


def clustered_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history clustered by start time, then read a time range without scanning other days."""
    table = copy_history_table(Snapshot(spark, data_dir))
    range_df = table.read_between(utc("2025-03-17 09:30"), utc("2025-03-19 15:00"))
    return with_map_entries(range_df).select(*MAIN_COLUMNS, "read_bytes")


def open_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored queries that are still open, flagging those that incremental loads no longer refresh."""
    return stuck.open_queries(Snapshot(spark, data_dir).history, NOW)


def stuck_query_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the queries that stayed open beyond the lookback their ended state, where the source has one."""
    snapshot = Snapshot(spark, data_dir)
    result_df = stuck.refresh_stuck(
        copy_history_table(snapshot), PublishedLog(snapshot.records), NOW
    )
    return result_df.select(
        "query_id",
        "refreshed",
        "old_status",
        "status",
        "query_start_time",
        "query_end_time",
        "duration",
    )


def duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table to one row per query and quarantine the removed rows."""
    repaired_df = repair_duplicates(copy_history_table(Snapshot(spark, data_dir)))
    return repaired_df.select(
        "query_id",
        "status",
        "is_final",
        "query_start_time",
        "query_end_time",
        "duration",
        "copies",
    )


def reconciliation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing or stale queries by ID from March 21 to the last load, and return the table."""
    snapshot = Snapshot(spark, data_dir)
    table = copy_history_table(snapshot)
    catch_up(table, PublishedLog(snapshot.records), utc("2025-03-21"), LAST_LOAD, NOW)
    return table.read().select(*MAIN_COLUMNS, "is_final", "load_tag")


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows in two passes: first those before March 8, then those before noon on March 14."""
    table = copy_history_table(Snapshot(spark, data_dir))
    for cutoff in ("2025-03-08", "2025-03-14 12:00"):
        archive_before(table, utc(cutoff))
    live_df, archived_df = (
        with_map_entries(source_table.read()).select(
            lit(label).alias("stored_in"), *MAIN_COLUMNS, "read_bytes", "load_tag"
        )
        for label, source_table in (
            ("live", table),
            ("archive", get_archive_table(table)),
        )
    )
    return live_df.union(archived_df)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase departed users' identities and query text from the table and its underlying files."""
    snapshot = Snapshot(spark, data_dir)
    table = copy_history_table(snapshot)
    erase_departed(table, snapshot.users)
    output_columns = [
        "query_id",
        "status",
        "query_text",
        "query_start_time",
        "user_id",
        "user_name",
        "spark_ui_url",
    ]
    output_columns += [
        "warehouse_id",
        "error_message",
        "duration",
        "executed_as_user_id",
        "executed_as_user_name",
    ]
    return with_map_entries(table.read()).select(
        *output_columns, "read_bytes", "load_tag"
    )


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup, then apply records published since the last load to both the table and the rollup."""
    snapshot = Snapshot(spark, data_dir)
    rollup = DailyRollup(copy_history_table(snapshot))
    rollup.rebuild()
    new_records_df = snapshot.records.filter(
        (col("seen_at") > LAST_LOAD) & isnotnull("query_start_time_ms")
    )
    rollup.apply(
        to_history_rows(get_latest_published(new_records_df).select(*RECORD_FIELDS))
    )
    return rollup.read()
