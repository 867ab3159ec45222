"""Sketches and models. Results are approximate, so tests check error bounds instead of comparing to reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from querytrail.clock import utc
from querytrail.models import outcomes
from querytrail.models.load_forecast import forecast_load
from querytrail.models.user_clusters import cluster_users
from querytrail.operators.latest import get_latest_published
from querytrail.operators.records import to_history_rows
from querytrail.plans.common import LAST_LOAD, MONTH_START, make_temp_target
from querytrail.reports import sketches
from querytrail.sources.snapshot import Snapshot


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly duration percentiles per warehouse by merging stored daily sketches."""
    store = sketches.DailySketches(
        spark, make_temp_target(spark, "duration_sketches"), sketches.duration_sketches
    )
    store.update(Snapshot(spark, data_dir).history)
    return sketches.weekly_percentiles(store.read())


def approx_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and statement texts per warehouse and overall by merging stored daily sketches."""
    store = sketches.DailySketches(
        spark, make_temp_target(spark, "distinct_sketches"), sketches.distinct_sketches
    )
    store.update(Snapshot(spark, data_dir).history)
    return sketches.distinct_usage(store.read())


def approx_heavy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: statement texts that account for at least 0.1% of all executions."""
    return sketches.heavy_statements(Snapshot(spark, data_dir).history)


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on the stored history and score queries that started since the last load."""
    snapshot = Snapshot(spark, data_dir)
    model = outcomes.fit_durations(
        _loaded_queries(snapshot),
        outcomes.QueryFeatures(snapshot.users, snapshot.warehouses),
    )
    return outcomes.predict_durations(model, _new_queries(snapshot))


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure classifier on the stored history and score queries that started since the last load."""
    snapshot = Snapshot(spark, data_dir)
    model = outcomes.fit_failures(
        _loaded_queries(snapshot),
        outcomes.QueryFeatures(snapshot.users, snapshot.warehouses),
    )
    return outcomes.predict_failures(model, _new_queries(snapshot))


def user_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four groups by reads, writes, night-time activity and long-running queries."""
    return cluster_users(Snapshot(spark, data_dir).history)


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly query counts per environment for the week starting March 24, using month-to-date history."""
    snapshot = Snapshot(spark, data_dir)
    return forecast_load(
        snapshot.history, snapshot.warehouses, MONTH_START, utc("2025-03-24")
    )


def _loaded_queries(snapshot: Snapshot) -> DataFrame:
    return snapshot.history.filter(col("query_start_time") < LAST_LOAD)


def _new_queries(snapshot: Snapshot) -> DataFrame:
    submission_cols = [
        "query_text",
        "statement_type",
        "query_start_time_ms",
        "channel_used",
        "user_id",
        "warehouse_id",
    ]
    latest = to_history_rows(
        get_latest_published(snapshot.records, *submission_cols, "status", "duration")
    )
    return latest.filter(col("query_start_time") >= LAST_LOAD)
