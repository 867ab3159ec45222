"""Individual load steps run in isolation, and size estimates for planned loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, map_keys

from querytrail.clock import HOUR, utc
from querytrail.functions.fields import all_not_null
from querytrail.loading import planning
from querytrail.operators import resume
from querytrail.operators.latest import get_latest_published, get_latest_state
from querytrail.operators.merge import merge_history
from querytrail.operators.records import to_history_rows, with_extra_columns
from querytrail.plans.common import NOW, SCALAR_COLUMNS, with_map_entries
from querytrail.sources.snapshot import Snapshot


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every published record to the history table's columns and types."""
    typed_df = with_map_entries(to_history_rows(Snapshot(spark, data_dir).records))
    metric_count = array_size(map_keys("metrics")).alias("metric_count")
    return typed_df.select(
        "record_id", *SCALAR_COLUMNS, "read_bytes", "channel_name", metric_count
    )


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add derived columns in order: ``run_ms`` depends on the replaced ``duration`` and the new ``queue_ms``."""
    queue_expr = "metrics['queue_time_ms']"
    definitions = [
        ("duration", "if(duration < 0, 0, duration)"),
        (
            "queue_ms",
            rf"if({queue_expr} rlike r'\A[0-9]{{1,15}}\z', bigint({queue_expr}), 0)",
        ),
        ("run_ms", "duration - queue_ms"),
        (
            "start_day",
            "date_from_unix_date(int(floor(unix_millis(query_start_time) / 86400000)))",
        ),
        ("is_delegated", "executed_as_user_id <> user_id"),
    ]
    derived_df = with_extra_columns(
        to_history_rows(Snapshot(spark, data_dir).records), definitions
    )
    return derived_df.select("record_id", "query_id", *dict(definitions))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records to each query's most advanced state so that the batch can be merged."""
    columns = [
        "query_id",
        "record_id",
        "status",
        "is_final",
        "query_start_time_ms",
        "query_end_time_ms",
        "duration",
    ]
    records = Snapshot(spark, data_dir).records.select(
        *columns, "execution_end_time_ms"
    )
    return get_latest_state(records).select(*columns, "versions")


def bounded_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch that starts before the merge's lower bound, and report updated, inserted and unchanged rows."""
    snapshot = Snapshot(spark, data_dir)
    fields = ["status", "query_start_time_ms", "query_end_time_ms", "error_message"]
    batch = (
        get_latest_published(snapshot.records, *fields)
        .filter(all_not_null("query_start_time_ms"))
        .select("query_id", *fields)
    )
    merged = merge_history(
        snapshot.history_with_extra_columns,
        to_history_rows(batch),
        utc("2025-03-28 20:00"),
    )
    return merged.select(
        "merge_action",
        "query_id",
        "status",
        "query_start_time",
        "query_end_time",
        "error_message",
        "load_tag",
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume point and the rule applied for each date from March 1 to April 10."""
    return resume.resume_points(
        Snapshot(spark, data_dir).history, date(2025, 3, 1), date(2025, 4, 10)
    )


def sliced_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split two weeks into independently fetchable six-hour slices and estimate their record and page counts."""
    return planning.estimate_slice_sizes(
        Snapshot(spark, data_dir).records, utc("2025-03-21"), NOW, 6 * HOUR
    )


def requested_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted load request and estimate how much it would fetch."""
    snapshot = Snapshot(spark, data_dir)
    return planning.estimate_request_sizes(snapshot.requests, snapshot.records, NOW)
