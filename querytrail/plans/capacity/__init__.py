"""Warehouse capacity planning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.plans.common import MONTH_END, MONTH_START
from querytrail.reports import capacity
from querytrail.sources.snapshot import Snapshot


def queue_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which many of a warehouse's queries were queued."""
    return capacity.queue_pressure(Snapshot(spark, data_dir).history)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's daily peak of queries in flight."""
    return capacity.peak_concurrency(Snapshot(spark, data_dir).history)


def hourly_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's utilisation for every hour of the month."""
    return capacity.hourly_busy_time(
        Snapshot(spark, data_dir).history, MONTH_START, MONTH_END
    )


def warehouse_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each warehouse's uptime periods from its queries and auto-stop setting."""
    snapshot = Snapshot(spark, data_dir)
    return capacity.uptime(snapshot.history, snapshot.warehouses)


def auto_stop_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's uptime, cost and cold starts under its current auto-stop setting and four others."""
    snapshot = Snapshot(spark, data_dir)
    return capacity.auto_stop_options(snapshot.history, snapshot.warehouses)


def noisy_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each long-running query, report other users' queries that queued on its warehouse while it ran."""
    return capacity.noisy_neighbours(Snapshot(spark, data_dir).history)
