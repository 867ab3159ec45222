"""Reports on user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.reports import users
from querytrail.sources.snapshot import Snapshot


def heaviest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top users who together account for 80% of each warehouse's task time."""
    snapshot = Snapshot(spark, data_dir)
    return users.top_users_by_task_time(snapshot.history, snapshot.users)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's queries, ending a session after 30 minutes without a new query."""
    return users.sessions(Snapshot(spark, data_dir).history)


def run_as_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who ran queries with another user's credentials and whether those accounts are still active."""
    snapshot = Snapshot(spark, data_dir)
    return users.impersonation_usage(snapshot.history, snapshot.users)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return users.active_users(Snapshot(spark, data_dir).history)
