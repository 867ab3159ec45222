"""Data quality audits of raw input, record arrival and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.audits import arrivals, inputs, stored
from querytrail.clock import utc
from querytrail.loading.imports import REJECTED_LINES, quarantine_invalid_lines
from querytrail.operators.latest import get_latest_published
from querytrail.operators.records import to_history_rows
from querytrail.plans.common import LAST_LOAD, NOW, make_temp_target
from querytrail.sources.json_records import rejected
from querytrail.sources.pages import parse_page_records
from querytrail.sources.snapshot import Snapshot
from querytrail.tables import BatchLog


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that fail schema validation and return the rejection reasons."""
    quarantine = BatchLog(spark, make_temp_target(spark, REJECTED_LINES))
    quarantine_invalid_lines(Snapshot(spark, data_dir).lines, quarantine)
    return quarantine.read().select("line_id", "file_name", "reason", "bad_field")


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusable recorded pages and invalid records in the remaining pages, with rejection reasons."""
    rejected_df = rejected(parse_page_records(Snapshot(spark, data_dir).pages))
    return rejected_df.select(
        "page_id", "http_status", "position", "reason", "bad_field"
    )


def metrics_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the metrics and channel objects of the export lines into string entries."""
    return inputs.explode_map_entries(Snapshot(spark, data_dir).lines)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the export lines, including those the fixed schema would drop or reject."""
    return inputs.detect_schema_drift(Snapshot(spark, data_dir).lines)


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the pagination of each recorded fetch to find fetches that lost records."""
    return inputs.audit_pagination(Snapshot(spark, data_dir).pages)


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and count the late-arriving queries that a load could miss."""
    return arrivals.compute_arrival_lag(Snapshot(spark, data_dir).records)


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each query's status timeline and flag status regressions."""
    return arrivals.build_status_timeline(Snapshot(spark, data_dir).records)


def history_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each data quality rule."""
    snapshot = Snapshot(spark, data_dir)
    return stored.count_rule_violations(
        snapshot.history, snapshot.users, snapshot.warehouses
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that differ between the table and the source, from March 21 to the last load."""
    snapshot = Snapshot(spark, data_dir)
    return stored.reconcile(
        snapshot.history, snapshot.records, utc("2025-03-21"), LAST_LOAD
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hour ranges where most source queries are missing from the table, from March 21 to the last load."""
    snapshot = Snapshot(spark, data_dir)
    return stored.gaps(snapshot.history, snapshot.records, utc("2025-03-21"), LAST_LOAD)


def merge_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-column changes from merging the latest records into rows from March 28 onward."""
    snapshot = Snapshot(spark, data_dir)
    return stored.preview_merge_changes(
        snapshot.history,
        to_history_rows(get_latest_published(snapshot.records)),
        utc("2025-03-28"),
    )


def warehouse_resume_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's resume point and the missing queries that a load from there would fetch or skip."""
    snapshot = Snapshot(spark, data_dir)
    return stored.compute_warehouse_backlog(snapshot.history, snapshot.records, NOW)
