"""Reports on recurring statements and query failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.reports import failures, statements
from querytrail.sources.snapshot import Snapshot


def query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by normalized statement, ignoring literals, comments, case and whitespace."""
    return statements.summarize_query_shapes(Snapshot(spark, data_dir).history)


def version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recurring statements before and after the upgrade from channel version 7.3 to 7.4."""
    return statements.version_regressions(
        Snapshot(spark, data_dir).history, "7.3", "7.4"
    )


def repeated_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each warehouse spent on reads that a result cache could have served."""
    return statements.repeated_reads(Snapshot(spark, data_dir).history)


def scheduled_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statements that a user runs on a regular schedule and report their interval."""
    return statements.detect_scheduled_statements(Snapshot(spark, data_dir).history)


def error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed queries by error class and statement type."""
    return failures.error_classes(Snapshot(spark, data_dir).history)


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed query's error message to a recurring template."""
    return failures.error_templates(Snapshot(spark, data_dir).history)


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed query to its user's next successful run of the same query text within an hour."""
    return failures.recoveries(Snapshot(spark, data_dir).history)
