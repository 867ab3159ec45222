"""User activity reports: top users, sessions, impersonation and active user counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from querytrail.clock import DAY, MINUTE
from querytrail.functions.fields import (
    has_status,
    metric_number,
    all_not_null,
    start_day,
    sum_or_zero,
    valid_duration,
)
from querytrail.functions.times import floor_to, shift_timestamp
from querytrail.operators.ordered import (
    with_range_buckets,
    with_period_start,
    with_running_aggregates,
)
from querytrail.scratch import materialize

MUTATING_TYPES = (
    "ALTER",
    "COPY",
    "CREATE",
    "DELETE",
    "DROP",
    "GRANT",
    "INSERT",
    "MERGE",
    "REPLACE",
    "REVOKE",
    "TRUNCATE",
    "UPDATE",
)


def top_users_by_task_time(
    history: DataFrame, users: DataFrame, percent: int = 80
) -> DataFrame:
    """Rank each warehouse's users by task time, through the first whose cumulative share reaches ``percent``."""
    task_ms = col("task_ms")
    total_ms = col("ms_ahead_total")
    per_user = (
        history.filter(all_not_null("warehouse_id", "user_id"))
        .groupBy("warehouse_id", "user_id")
        .agg(F.sum(metric_number("task_total_time_ms")).alias("task_ms"))
        .filter(task_ms > 0)
        .withColumn("order", struct((-task_ms).alias("less_time"), "user_id"))
    )
    per_user = materialize(with_range_buckets(per_user, "warehouse_id", "order"))
    running_aggs = {"users_ahead": (F.sum, lit(1)), "ms_ahead": (F.sum, task_ms)}
    return (
        with_running_aggregates(
            per_user,
            ["warehouse_id"],
            "order",
            col("range_no"),
            totals=True,
            **running_aggs,
        )
        .fillna(0, list(running_aggs))
        .filter(
            col("ms_ahead").cast("decimal(20)") * 100
            < total_ms.cast("decimal(20)") * percent
        )
        .join(users, "user_id", "left")
        .select(
            "warehouse_id",
            "user_id",
            (col("users_ahead") + 1).cast("int").alias("place"),
            "user_name",
            "team",
            task_ms,
            ((col("ms_ahead") + task_ms) / total_ms).alias("running_share"),
        )
    )


def sessions(history: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's queries. A query starting more than ``gap`` after the previous one opens a new session.

    Queries in the same time bucket of length ``gap`` always share a session, so they are aggregated before sorting.
    This limits skew: even the busiest account has only a few rows per bucket.
    """
    start_time = col("query_start_time")
    buckets = (
        history.filter(all_not_null("user_id", "query_start_time"))
        .groupBy("user_id", "warehouse_id", floor_to(start_time, gap).alias("slot"))
        .agg(
            F.min(start_time).alias("span_start"),
            shift_timestamp(F.max(start_time), gap).alias("span_end"),
            count("*").alias("queries"),
            count_if(has_status("FAILED")).alias("failed"),
            F.sum(valid_duration()).alias("total_duration"),
        )
    )
    return (
        with_period_start(buckets, ["user_id"], DAY)
        .groupBy("user_id", col("period_start").alias("first_start"))
        .agg(
            shift_timestamp(F.max("span_end"), -gap).alias("last_start"),
            F.sum("queries").alias("queries"),
            F.sum("failed").alias("failed"),
            count_distinct("warehouse_id").alias("warehouse_count"),
            sum_or_zero("total_duration").alias("total_duration"),
        )
    )


def impersonation_usage(history: DataFrame, users: DataFrame) -> DataFrame:
    """Count the queries and mutating statements each user ran as another account, with that account's status."""
    submitters = users.select("user_id", "team")
    run_as_accounts = users.select(
        col("user_id").alias("executed_as_user_id"),
        col("team").alias("account_team"),
        when(col("is_active"), "active")
        .otherwise("inactive")
        .alias("credential_state"),
    )
    pair_stats = (
        history.filter(col("user_id") != col("executed_as_user_id"))
        .groupBy("user_id", "executed_as_user_id")
        .agg(
            count("*").alias("queries"),
            count_if(col("statement_type").isin(*MUTATING_TYPES)).alias("changes"),
            F.min("query_start_time").alias("first_start"),
            F.max("query_start_time").alias("last_start"),
        )
    )
    return (
        pair_stats.join(submitters, "user_id", "left")
        .join(run_as_accounts, "executed_as_user_id", "left")
        .select(
            *pair_stats.columns,
            "credential_state",
            (col("team") == col("account_team")).alias("same_team"),
        )
        .fillna({"credential_state": "unlisted"})
    )


def active_users(
    history: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active user counts over each trailing window in ``window_days``, for every day with activity.

    Each of a user's active days is forward-filled until their next one, so the user is counted at most once
    per date and no distinct count over a sliding window is needed.
    """
    max_window_days = max(window_days)
    day_window = Window.partitionBy("user_id").orderBy("start_day")
    fill_days = least(
        datediff(lead("start_day").over(day_window), "start_day"), lit(max_window_days)
    )
    days_since_active = col("age")
    user_count = col("count")
    return (
        history.filter(all_not_null("user_id", "query_start_time"))
        .select("user_id", start_day())
        .distinct()
        .withColumns(
            {
                "days_vouched": fill_days,
                "is_first": lag("start_day").over(day_window).isNull(),
            }
        )
        .groupBy("start_day", "days_vouched", "is_first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days_vouched") - 1)))
        .groupBy(date_add("start_day", days_since_active).alias("start_day"))
        .agg(
            *[
                F.sum(when(days_since_active < days, user_count)).alias(
                    f"users_{days}d"
                )
                for days in window_days
            ],
            sum_or_zero(
                when((days_since_active == 0) & col("is_first"), user_count)
            ).alias("new_users"),
            F.min(days_since_active).alias("days_idle"),
        )
        .filter(col("days_idle") == 0)
        .drop("days_idle")
    )
