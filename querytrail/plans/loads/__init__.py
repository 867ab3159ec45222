"""Batch loads into the history table. Each returns the table that it wrote."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from querytrail import cli
from querytrail.clock import DAY, HOUR, utc
from querytrail.functions.fields import start_day
from querytrail.loading.imports import import_lines, import_pages
from querytrail.loading.loader import HistoryLoader, UnknownCallerError
from querytrail.loading.settings import LoadSettings
from querytrail.plans.common import (
    LAST_LOAD,
    MAIN_COLUMNS,
    NOW,
    SCALAR_COLUMNS,
    new_history_table,
    with_map_entries,
    make_temp_target,
    copy_history_table,
)
from querytrail.sources.published import PublishedLog
from querytrail.sources.snapshot import Snapshot
from querytrail.tables import HistoryTable

log = logging.getLogger(__name__)

CALLER = "svc-dashboards@corp.example"


def initial_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load: create the table and backfill the default seven days."""
    loaded_df = _run_load(
        Snapshot(spark, data_dir), LoadSettings(make_temp_target(spark))
    )
    return with_map_entries(loaded_df).select(
        *SCALAR_COLUMNS, "read_bytes", "channel_name"
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load: resume from the stored table, fetch new and open queries, upsert and compact."""
    snapshot = Snapshot(spark, data_dir)
    loaded_df = _run_load(snapshot, LoadSettings(copy_history_table(snapshot).target))
    return with_map_entries(loaded_df).select(*SCALAR_COLUMNS, "read_bytes", "load_tag")


def overlapping_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load from four days before the resume point to capture late-arriving queries."""
    snapshot = Snapshot(spark, data_dir)
    return _run_load(
        snapshot, LoadSettings(copy_history_table(snapshot).target, overlap=4 * DAY)
    ).select(*MAIN_COLUMNS, "load_tag")


def continuous_polling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine loads six hours apart in continuous mode, updating open queries to their final state."""
    snapshot = Snapshot(spark, data_dir)
    settings = LoadSettings(
        copy_history_table(snapshot, HOUR).target, mode="continuous"
    )
    loader = HistoryLoader(spark, PublishedLog(snapshot.records), settings)
    loader.prepare()
    loader.poll(LAST_LOAD + load_number * 6 * HOUR for load_number in range(1, 10))
    return loader.table.read().select(*MAIN_COLUMNS, "is_final")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a load between write and commit, restart it, then rerun it.

    Each run uses its own loader, so the table is the only state shared between runs.
    """
    snapshot = Snapshot(spark, data_dir)
    table = copy_history_table(snapshot)
    interrupted_loader, restart_loader, rerun_loader = (
        HistoryLoader(
            spark,
            PublishedLog(snapshot.records),
            LoadSettings(table.target),
            clock=lambda: NOW - DAY,
        )
        for _ in range(3)
    )

    def interrupt_commit(_written_df: DataFrame) -> None:
        raise InterruptedError("stopped before the commit")

    interrupted_loader.table.before_commit = interrupt_commit
    with suppress(InterruptedError):
        interrupted_loader.run()
    restart_loader.run()
    rerun_loader.run()
    return table.read().select(*MAIN_COLUMNS, "error_message")


def reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a populated table with an empty one and backfill it from 24 hours before midnight."""
    snapshot = Snapshot(spark, data_dir)
    settings = LoadSettings(
        copy_history_table(snapshot).target, reset=True, backfill_period="24 hours"
    )
    return _run_load(snapshot, settings).select(*MAIN_COLUMNS)


def range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a past time range to fill gaps and refresh stale rows."""
    snapshot = Snapshot(spark, data_dir)
    start = utc("2025-03-24 06:30:00.250")
    end = utc("2025-03-29 18:00")
    settings = LoadSettings(
        copy_history_table(snapshot).target,
        incremental=False,
        start_time=start,
        end_time=end,
    )
    return _run_load(snapshot, settings).select(
        *MAIN_COLUMNS, "error_message", "load_tag"
    )


def filtered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the finance team's queries on production warehouses, excluding metrics."""
    snapshot = Snapshot(spark, data_dir)
    settings = LoadSettings(
        copy_history_table(snapshot).target,
        user_ids=_get_team_user_ids(snapshot, "finance"),
        warehouse_ids=snapshot.warehouses.filter(col("environment") == "prod").select(
            "warehouse_id"
        ),
        include_metrics=False,
    )
    return _run_load(snapshot, settings).select(
        *MAIN_COLUMNS, isnotnull("metrics").alias("has_metrics")
    )


def current_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 14 days of the caller's queries, overriding the user filter. Load nothing if the caller is unknown."""
    snapshot = Snapshot(spark, data_dir)
    table = new_history_table(spark)
    table.create()
    caller_id = (
        snapshot.users.filter(col("user_name") == CALLER)
        .agg(F.min("user_id"))
        .collect()[0][0]
    )
    settings = LoadSettings(
        table.target,
        backfill_period="14 days",
        user_ids=_get_team_user_ids(snapshot, "finance"),
        only_current_user=True,
    )
    try:
        _run_load(snapshot, settings, caller_id)
    except UnknownCallerError as exc:
        log.error("The load for %s was refused: %s", CALLER, exc)
    return table.read().select(*MAIN_COLUMNS, "user_name", "executed_as_user_id")


def evolving_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load with schema evolution: add two columns and preserve ``load_tag``, which the source lacks."""
    snapshot = Snapshot(spark, data_dir)
    settings = LoadSettings(
        copy_history_table(snapshot).target,
        incremental=False,
        start_time=utc("2025-04-01"),
        end_time=NOW,
        extra_columns=[
            ("duration_s", "duration / 1000"),
            ("is_slow", "duration_s >= 60"),
            ("statement_type", "coalesce(statement_type, 'OTHER')"),
        ],
    )
    return _run_load(snapshot, settings).select(
        "query_id",
        "status",
        "query_start_time",
        "duration",
        "statement_type",
        "load_tag",
        "duration_s",
        "is_slow",
    )


def command_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 30 days through the command-line entry point, and summarize the table by day and status."""
    target = make_temp_target(spark)
    positional_args = [
        target.catalog,
        target.schema,
        target.table,
        "triggered",
        "30 days",
        "no",
    ]
    source_args = [
        "--published-log",
        Snapshot(spark, data_dir).path("history_records"),
        "--as-of",
        NOW.isoformat(),
    ]
    cli.main([*positional_args, *source_args, "--location", target.location], spark)
    by_day_and_status = (
        HistoryTable(spark, target).read().groupBy(start_day(), "status")
    )
    return by_day_and_status.agg(
        count("*").alias("queries"),
        count("metrics").alias("with_metrics"),
        F.min("query_start_time").alias("first_start"),
        F.max("query_start_time").alias("last_start"),
    )


def paged_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from recorded API response pages, rejecting unusable pages and invalid records."""
    table = new_history_table(spark)
    import_pages(Snapshot(spark, data_dir).pages, table)
    return with_map_entries(table.read()).select(
        *MAIN_COLUMNS, "query_text", "is_final", "read_bytes"
    )


def landed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from export files, quarantining invalid lines."""
    table = new_history_table(spark)
    import_lines(Snapshot(spark, data_dir).lines, table)
    return with_map_entries(table.read()).select(
        *SCALAR_COLUMNS, "read_bytes", "channel_name"
    )


def _run_load(
    snapshot: Snapshot, settings: LoadSettings, caller_id: int | None = None
) -> DataFrame:
    loader = HistoryLoader(
        snapshot.spark,
        PublishedLog(snapshot.records, caller_id),
        settings,
        clock=lambda: NOW,
    )
    loader.run()
    return loader.table.read()


def _get_team_user_ids(snapshot: Snapshot, team: str) -> DataFrame:
    return snapshot.users.filter(col("team") == team).select("user_id")
