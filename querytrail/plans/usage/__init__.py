"""Reports on query volume, cost and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.plans.common import MONTH_END, MONTH_START
from querytrail.reports import performance, usage
from querytrail.sources.snapshot import Snapshot


def warehouse_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate query volume, failures, users, run time and bytes read per warehouse and day."""
    snapshot = Snapshot(spark, data_dir)
    return usage.daily_usage(snapshot.history, snapshot.warehouses)


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily query volume per warehouse, flagging spikes relative to the preceding week."""
    return usage.detect_usage_spikes(Snapshot(spark, data_dir).history)


def statement_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate query count and run time by environment, statement type and status, with all subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return usage.statement_mix(snapshot.history, snapshot.warehouses)


def team_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the month's billing units to teams in proportion to their run time."""
    snapshot = Snapshot(spark, data_dir)
    return usage.chargeback(
        snapshot.history, snapshot.warehouses, snapshot.users, MONTH_START, MONTH_END
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per warehouse and statement type."""
    return performance.latency_percentiles(Snapshot(spark, data_dir).history)


def slowest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest-running queries per warehouse and day."""
    return performance.slowest_queries(Snapshot(spark, data_dir).history)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each execution metric by statement type."""
    return performance.metric_summary(Snapshot(spark, data_dir).history)


def scan_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cache usage, file pruning and spill per warehouse and week."""
    return performance.scan_efficiency(Snapshot(spark, data_dir).history)
