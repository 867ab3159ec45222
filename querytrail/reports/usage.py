"""Warehouse usage and cost reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    grouping_id,
    lit,
    sort_array,
    unix_date,
    when,
)

from querytrail.clock import HOUR, utc
from querytrail.functions.fields import (
    billing_rate,
    has_status,
    metric_number,
    all_not_null,
    start_day,
    sum_or_zero,
    valid_duration,
)
from querytrail.functions.times import floor_to

BASELINE_DAYS = 7


def daily_usage(history: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate query volume, failures, users, duration and bytes read per warehouse and day."""
    totals = (
        history.filter(all_not_null("query_start_time"))
        .groupBy("warehouse_id", start_day())
        .agg(
            count("*").alias("queries"),
            count_if(has_status("FAILED")).alias("failed"),
            count_if(has_status("CANCELED")).alias("canceled"),
            count_distinct("user_id").alias("users"),
            F.sum(valid_duration()).alias("total_duration"),
            avg(valid_duration()).alias("avg_duration"),
            F.sum(metric_number("read_bytes")).alias("read_bytes"),
        )
    )
    enriched = totals.join(
        warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id", "left"
    )
    return enriched.select(
        "warehouse_id", "start_day", "warehouse_name", *totals.columns[2:]
    )


def detect_usage_spikes(
    history: DataFrame, factor: float = 1.5, min_queries: int = 10
) -> DataFrame:
    """Flag spikes in each warehouse's daily query count against its prior 7-day median. Missing days count as 0."""
    day_window = Window.partitionBy("warehouse_id").orderBy(unix_date("start_day"))
    prior_week_counts = collect_list("queries").over(
        day_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    median = coalesce(
        get(sort_array(prior_week_counts, asc=False), BASELINE_DAYS // 2), lit(0)
    )
    has_full_week = (
        datediff("start_day", F.min("start_day").over(day_window)) >= BASELINE_DAYS
    )
    is_spike = (col("queries") >= min_queries) & (
        col("queries") > factor * col("baseline")
    )
    return (
        history.filter(all_not_null("warehouse_id", "query_start_time"))
        .groupBy("warehouse_id", start_day())
        .agg(count("*").alias("queries"))
        .withColumn("baseline", when(has_full_week, median))
        .withColumn("is_spike", is_spike.eqNullSafe(True))
    )


def statement_mix(history: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate queries, users and duration by environment, statement type and status, with all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: environment (4), statement type (2) and status (1).
    Rows are pre-aggregated per user, so the cube expands aggregates rather than individual queries.
    """
    dimensions = ["environment", "statement_type", "status"]
    return (
        history.groupBy("warehouse_id", "statement_type", "status", "user_id")
        .agg(
            count("*").alias("queries"), F.sum(valid_duration()).alias("total_duration")
        )
        .join(warehouses.select("warehouse_id", "environment"), "warehouse_id", "left")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("queries").alias("queries"),
            count_distinct("user_id").alias("users"),
            sum_or_zero("total_duration").alias("total_duration"),
        )
        .select("total_level", *dimensions, "queries", "users", "total_duration")
    )


def chargeback(
    history: DataFrame,
    warehouses: DataFrame,
    users: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Allocate billing units per team and warehouse for queries that started in ``[start, end)``.

    Each hour in which a query starts is billed once at the warehouse's rate and prorated by query duration.
    """
    query_start = col("query_start_time")
    rate = col("units_per_hour")
    rates = warehouses.filter(billing_rate().isNotNull()).select("warehouse_id", rate)
    hourly_duration = F.sum("total_duration").over(
        Window.partitionBy("warehouse_id", "hour")
    )
    aggs = [
        F.sum("queries").alias("queries"),
        F.sum("total_duration").alias("total_duration"),
    ]
    return (
        history.filter(
            (query_start >= utc(start))
            & (query_start < utc(end))
            & (col("duration") > 0)
        )
        .groupBy("warehouse_id", floor_to(query_start, HOUR).alias("hour"), "user_id")
        .agg(count("*").alias("queries"), F.sum("duration").alias("total_duration"))
        .join(users.select("user_id", "team"), "user_id", "left")
        .groupBy("warehouse_id", "hour", "team")
        .agg(*aggs)
        .withColumn("share", col("total_duration") / hourly_duration)
        .join(rates, "warehouse_id")
        .groupBy("team", "warehouse_id")
        .agg(*aggs, F.sum(col("share") * rate).alias("units"))
    )
