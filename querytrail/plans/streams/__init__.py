"""Streaming jobs, each replaying the snapshot's records or lines in arrival order with one restart.

Record tables are partitioned by hour. Monitors that store only a few narrow columns use daily partitions, because
each of their three batches spans several full days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.clock import DAY, HOUR
from querytrail.plans.common import MAIN_COLUMNS, new_history_table, make_temp_target
from querytrail.sources.snapshot import Snapshot
from querytrail.streaming.loads import ExportStreamLoad, RecordStreamLoad
from querytrail.streaming.monitors import (
    MONITORED_FIELDS,
    FailureAlerts,
    HourlyThroughput,
    Monitor,
    OpenQueries,
    QueueToEnd,
)
from querytrail.streaming.replay import replay
from querytrail.tables.history_table import LOADS_PER_COMPACTION


def stream_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record stream into a new history table, using enough micro-batches to trigger compaction."""
    job = RecordStreamLoad(new_history_table(spark, HOUR))
    loaded_df = replay(
        Snapshot(spark, data_dir).records,
        "record_id",
        job,
        batches=LOADS_PER_COMPACTION,
    )
    return loaded_df.select(*MAIN_COLUMNS, "record_id", "is_final", "error_message")


def stream_landed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export lines exactly once as they arrive and report ingestion results per file."""
    return replay(
        Snapshot(spark, data_dir).lines,
        "line_id",
        ExportStreamLoad(new_history_table(spark, HOUR)),
    )


def stream_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live hourly counts of ended queries per warehouse."""
    return _run_monitor(
        Snapshot(spark, data_dir),
        HourlyThroughput(spark, make_temp_target(spark, "hourly_throughput"), DAY),
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for sliding one-hour windows in which a warehouse has an unusually high query failure rate."""
    return _run_monitor(
        Snapshot(spark, data_dir),
        FailureAlerts(spark, make_temp_target(spark, "failure_alerts"), DAY),
    )


def stream_open_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List queries still open at the end of the stream, flagging stale and reopened ones."""
    return _run_monitor(
        Snapshot(spark, data_dir),
        OpenQueries(spark, make_temp_target(spark, "open_queries"), DAY),
    )


def stream_queue_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each queued record to its query's terminal record, if one follows within ten minutes."""
    return _run_monitor(
        Snapshot(spark, data_dir),
        QueueToEnd(spark, make_temp_target(spark, "queue_to_end")),
    )


def _run_monitor(snapshot: Snapshot, monitor: Monitor) -> DataFrame:
    return replay(snapshot.records.select(*MONITORED_FIELDS), "record_id", monitor)
