"""Reports on recurring statements: cost, performance regressions, repeated reads and schedule detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from querytrail.clock import HOUR
from querytrail.functions.fields import (
    from_result_cache,
    has_status,
    metric_number,
    all_not_null,
    sum_or_zero,
    valid_duration,
)
from querytrail.functions.sql_text import fingerprint, masked_shape, normalized_shape
from querytrail.functions.times import floor_to, shift_timestamp
from querytrail.operators.ordered import with_running_aggregates
from querytrail.operators.percentiles import exact_percentiles
from querytrail.scratch import materialize


def summarize_query_shapes(history: DataFrame) -> DataFrame:
    """Aggregate queries by normalized text, ignoring literals, comments, case and whitespace."""
    normalized = history.filter(all_not_null("query_text")).select(
        normalized_shape("query_text").alias("shape"),
        fingerprint("query_text").alias("text"),
        "user_id",
        "duration",
    )
    return normalized.groupBy("shape").agg(
        count("*").alias("queries"),
        count_distinct("text").alias("texts"),
        count_distinct("user_id").alias("users"),
        sum_or_zero(valid_duration()).alias("total_duration"),
    )


def version_regressions(
    history: DataFrame,
    old_version: str,
    new_version: str,
    min_runs: int = 3,
    factor: float = 1.5,
) -> DataFrame:
    """Compare the median execution time of each warehouse's recurring statements across two channel versions.

    Result cache hits are excluded because they do not reflect engine performance.
    """
    version = col("channel_used")["version"]
    is_comparable = (
        has_status("FINISHED")
        & version.isin(old_version, new_version)
        & ~from_result_cache()
    )
    runs = (
        history.filter(is_comparable)
        .filter(all_not_null("query_text", "warehouse_id"))
        .select(
            "warehouse_id",
            masked_shape("query_text").alias("shape"),
            (version == new_version).alias("is_new"),
            metric_number("execution_time_ms").alias("ms"),
        )
    )

    def get_version_stat(is_new: bool, name: str) -> Column:
        return F.max(when(col("is_new") == is_new, col(name)))

    return (
        exact_percentiles(
            runs, ["warehouse_id", "shape", "is_new"], "ms", "runs", median=50
        )
        .filter(col("runs") >= min_runs)
        .groupBy("warehouse_id", "shape")
        .agg(
            get_version_stat(False, "runs").alias("old_runs"),
            get_version_stat(True, "runs").alias("new_runs"),
            get_version_stat(False, "median").alias("old_ms"),
            get_version_stat(True, "median").alias("new_ms"),
        )
        .dropna()
        .withColumn("regressed", col("new_ms") > factor * col("old_ms"))
    )


def repeated_reads(history: DataFrame, cache_ttl: timedelta = HOUR) -> DataFrame:
    """Report the count and cost of finished SELECTs that repeat an identical one within ``cache_ttl``, per warehouse.

    Runs are grouped into time buckets of length ``cache_ttl``, so any run after a bucket's earliest start is a rerun.
    Only that earliest start is compared with the previous bucket, so the window processes one row per bucket.
    """
    start_time = col("query_start_time")
    measures = {
        "runs": lit(1),
        "uncached": (~from_result_cache()).cast("int"),
        "uncached_ms": when(~from_result_cache(), valid_duration()),
    }
    buckets = (
        history.filter(has_status("FINISHED") & (col("statement_type") == "SELECT"))
        .filter(all_not_null("warehouse_id", "query_text", "query_start_time"))
        .groupBy("warehouse_id", fingerprint("query_text").alias("text"), start_time)
        .agg(*[sum_or_zero(measure).alias(name) for name, measure in measures.items()])
        .groupBy("warehouse_id", "text", floor_to(start_time, cache_ttl).alias("slot"))
        .agg(
            F.min(struct(start_time.alias("start"), *measures)).alias("first"),
            F.max(start_time).alias("last_start"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    previous_start = lag("last_start").over(
        Window.partitionBy("warehouse_id", "text").orderBy("slot")
    )

    def sum_over_reruns(name: str) -> Column:
        return F.sum(
            col(name) - when(col("first_is_rerun"), 0).otherwise(col("first")[name])
        )

    return (
        buckets.withColumn(
            "first_is_rerun",
            col("first.start") <= shift_timestamp(previous_start, cache_ttl),
        )
        .groupBy("warehouse_id")
        .agg(
            F.sum("runs").alias("selects"),
            sum_over_reruns("runs").alias("reruns"),
            sum_over_reruns("uncached").alias("uncached_reruns"),
            sum_over_reruns("uncached_ms").alias("uncached_ms"),
        )
    )


def detect_scheduled_statements(
    history: DataFrame,
    min_runs: int = 10,
    min_period_s: int = 600,
    tolerance_percent: int = 5,
    min_regular_percent: int = 75,
) -> DataFrame:
    """Find statements that a user runs at regular intervals, using the median gap between runs as the period.

    A statement's gaps sum to its time span, so even a year of history has at most about 8,000 distinct gap lengths.
    After aggregating by gap length, they are few enough to sort in a single window partition.
    """
    keys = ["user_id", "shape"]
    start_s = col("second")
    gap = col("gap")
    gap_count = col("count")
    period = col("period_s")
    start_times = materialize(
        history.filter(all_not_null("user_id", "query_text", "query_start_time"))
        .withColumns(
            {
                "shape": masked_shape("query_text"),
                "second": unix_seconds("query_start_time"),
            }
        )
        .select(*keys, start_s)
        .distinct()
    )
    statement_window = Window.partitionBy(*keys)
    reaches_median = 2 * F.sum(gap_count).over(statement_window.orderBy(gap)) >= F.sum(
        gap_count
    ).over(statement_window)
    is_regular = 100 * F.abs(gap - period) <= tolerance_percent * period
    return (
        with_running_aggregates(
            start_times,
            keys,
            "second",
            shiftright(start_s, 18),
            previous=(F.max, start_s),
        )
        .filter(all_not_null("previous"))
        .groupBy(*keys, (start_s - col("previous")).alias("gap"))
        .count()
        .withColumn("past_middle", reaches_median)
        .withColumn(
            "period_s", F.min(when(col("past_middle"), gap)).over(statement_window)
        )
        .groupBy(*keys, period)
        .agg(
            (F.sum(gap_count) + 1).alias("runs"),
            F.sum(when(is_regular, gap_count)).alias("regular_gaps"),
        )
        .filter((col("runs") >= min_runs) & (period >= min_period_s))
        .filter(100 * col("regular_gaps") >= min_regular_percent * (col("runs") - 1))
        .select(*keys, "runs", period, "regular_gaps")
    )
