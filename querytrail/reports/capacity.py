"""Warehouse load over time: queueing, concurrency, busy time and uptime."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from querytrail.clock import HOUR, MILLISECOND, MINUTE, utc
from querytrail.functions.fields import billing_rate, metric_number, all_not_null
from querytrail.functions.times import floor_to, to_micros, shift_timestamp, utc_day
from querytrail.operators.lookup import join_lookup
from querytrail.operators.ordered import (
    preceding_rows_window,
    sum_over_ranges,
    with_period_start,
    with_running_aggregates,
)
from querytrail.scratch import materialize

NOTICEABLE_WAIT_MS = 1000
DEFAULT_AUTO_STOP_MINUTES = 10

_HOUR_MS = HOUR // MILLISECOND


def queue_pressure(
    history: DataFrame, min_queued: int = 2, min_queued_ratio: float = 0.25
) -> DataFrame:
    """Find consecutive hours in which a warehouse's queued queries reach ``min_queued`` and ``min_queued_ratio``."""
    hourly_stats = (
        history.withColumn("queue_ms", metric_number("queue_time_ms"))
        .filter(all_not_null("warehouse_id", "query_start_time"))
        .groupBy("warehouse_id", floor_to("query_start_time", HOUR).alias("hour"))
        .agg(
            count("queue_ms").alias("queries"),
            count_if(col("queue_ms") >= NOTICEABLE_WAIT_MS).alias("waited"),
            F.sum("queue_ms").alias("queue_ms"),
        )
    )
    hour_rank = row_number().over(Window.partitionBy("warehouse_id").orderBy("hour"))
    return (
        hourly_stats.filter(
            (col("waited") >= min_queued)
            & (col("waited") >= min_queued_ratio * col("queries"))
        )
        .withColumn("run", unix_micros("hour") - hour_rank * to_micros(HOUR))
        .groupBy("warehouse_id", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            count("*").alias("hour_count"),
            *[F.sum(name).alias(name) for name in ("queries", "waited", "queue_ms")],
        )
        .drop("run")
    )


def peak_concurrency(history: DataFrame) -> DataFrame:
    """Return the peak number of concurrent queries per warehouse and day, and when it was first reached.

    A query is active from its start (inclusive) to its end (exclusive). Concurrency at a given time
    is the cumulative number of starts minus the cumulative number of ends.
    """
    event_counts = (
        history.filter(
            isnotnull("warehouse_id")
            & (col("query_end_time") > col("query_start_time"))
        )
        .select(
            "warehouse_id",
            posexplode(array("query_start_time", "query_end_time")).alias(
                "is_end", "at"
            ),
        )
        .groupBy("warehouse_id", "at")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    starts, ends = col("starts"), col("ends")
    running_totals = with_running_aggregates(
        event_counts,
        ["warehouse_id"],
        "at",
        floor_to("at", MINUTE),
        started=(F.sum, starts),
        ended=(F.sum, ends),
    )
    concurrency = coalesce(col("started") - col("ended"), lit(0)) + starts - ends
    return (
        running_totals.filter(starts > 0)
        .groupBy("warehouse_id", utc_day("at").alias("start_day"))
        .agg(
            F.sum(starts).alias("started"),
            F.max(concurrency).alias("peak"),
            min_by("at", struct(-concurrency, "at")).alias("peak_at"),
        )
    )


def hourly_busy_time(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute total query run time and wall-clock busy time per warehouse and hour from ``start`` to ``end``.

    Queries are split at hour boundaries. Segments that start in the same millisecond are merged before
    sorting, which bounds the number of rows per hour regardless of query volume.
    """
    clipped_start_ms = greatest(
        unix_millis("query_start_time"), unix_millis(lit(utc(start)))
    )
    clipped_end_ms = least(unix_millis("query_end_time"), unix_millis(lit(utc(end))))
    hour = col("hour")
    segment_start = col("piece_start")
    segment_end = col("piece_end")
    overlaps_period = (col("query_start_time") < utc(end)) & (
        col("query_end_time") > utc(start)
    )
    segments = (
        history.filter(
            isnotnull("warehouse_id")
            & overlaps_period
            & (clipped_start_ms < clipped_end_ms)
        )
        .withColumn(
            "hour",
            explode(
                sequence(
                    clipped_start_ms - pmod(clipped_start_ms, _HOUR_MS),
                    clipped_end_ms - 1,
                    lit(_HOUR_MS),
                )
            ),
        )
        .withColumns(
            {
                "piece_start": greatest(clipped_start_ms, hour),
                "piece_end": least(clipped_end_ms, hour + _HOUR_MS),
            }
        )
        .groupBy("warehouse_id", hour, segment_start)
        .agg(
            count("*").alias("queries"),
            F.sum(segment_end - segment_start).alias("query_ms"),
            F.max(segment_end).alias("piece_end"),
        )
    )
    covered_until = greatest(
        F.max(segment_end).over(
            preceding_rows_window(["warehouse_id", hour], segment_start)
        ),
        segment_start,
    )
    return (
        segments.withColumn("busy_ms", greatest(segment_end - covered_until, lit(0)))
        .groupBy("warehouse_id", hour)
        .agg(*[F.sum(name).alias(name) for name in ("queries", "query_ms", "busy_ms")])
        .select(
            "warehouse_id",
            timestamp_millis(hour).alias("hour_start"),
            "queries",
            "query_ms",
            "busy_ms",
        )
    )


def uptime(history: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return each warehouse's uptime periods. A query keeps it up until the query's end plus the auto-stop timeout.

    Queries that start in the same timeout-sized time bucket always belong to the same period,
    so they are pre-aggregated per user before sorting.
    """
    timeout_micros = _auto_stop_minutes().cast("long") * to_micros(MINUTE)
    start_micros = unix_micros("query_start_time")
    stop_time = timestamp_micros(
        unix_micros(greatest("query_start_time", "query_end_time")) + timeout_micros
    )
    spans = (
        history.filter(all_not_null("warehouse_id", "query_start_time"))
        .join(
            warehouses.select("warehouse_id", "auto_stop_mins"), "warehouse_id", "left"
        )
        .groupBy(
            "warehouse_id",
            "user_id",
            (start_micros - pmod(start_micros, greatest(timeout_micros, lit(1)))).alias(
                "slot"
            ),
        )
        .agg(
            F.min("query_start_time").alias("span_start"),
            F.max(stop_time).alias("span_end"),
            count("*").alias("rows"),
        )
    )
    return (
        with_period_start(spans, ["warehouse_id"], MINUTE)
        .groupBy("warehouse_id", col("period_start").alias("up_from"))
        .agg(
            F.max("span_end").alias("up_until"),
            F.sum("rows").alias("queries"),
            count_distinct("user_id").alias("users"),
        )
    )


def auto_stop_options(
    history: DataFrame,
    warehouses: DataFrame,
    timeout_minutes: Sequence[int] = (1, 5, 10, 30),
) -> DataFrame:
    """Estimate each listed warehouse's cost under its current auto-stop timeout and each of ``timeout_minutes``.

    A shorter timeout reduces ``units`` but increases ``cold_starts``. Both are derived from the idle gaps between
    queries, so the queries are sorted only once regardless of how many timeouts are compared.
    """
    start = col("start")
    end = col("end")
    idle_micros = col("idle")
    query_intervals = (
        history.filter(all_not_null("warehouse_id", "query_start_time"))
        .groupBy("warehouse_id", col("query_start_time").alias("start"))
        .agg(F.max(greatest("query_start_time", "query_end_time")).alias("end"))
    )
    prev_max_end = unix_micros("reach")
    idle_busy_times = with_running_aggregates(
        query_intervals,
        ["warehouse_id"],
        "start",
        floor_to(start, MINUTE),
        reach=(F.max, end),
    ).select(
        "warehouse_id",
        (unix_micros(start) - prev_max_end).alias("idle"),
        greatest(
            unix_micros(end) - greatest(unix_micros(start), prev_max_end), lit(0)
        ).alias("busy"),
    )
    timeout_options = array_union(
        lit(list(timeout_minutes)), array(_auto_stop_minutes())
    )
    timeout_micros = col("option_mins").cast("long") * to_micros(MINUTE)
    up_hours = F.sum(
        col("busy") + greatest(least(idle_micros, timeout_micros), lit(0))
    ) / to_micros(HOUR)
    return (
        join_lookup(idle_busy_times, warehouses, ["warehouse_id"], "inner")
        .withColumn("option_mins", explode(timeout_options))
        .groupBy(
            "warehouse_id",
            "option_mins",
            (col("option_mins") == _auto_stop_minutes()).alias("is_current"),
        )
        .agg(
            count_if(idle_micros.isNull() | (idle_micros > timeout_micros)).alias(
                "cold_starts"
            ),
            up_hours.alias("up_hours"),
            (up_hours * F.max(billing_rate())).alias("units"),
        )
    )


def noisy_neighbours(
    history: DataFrame, min_duration: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the count and queue time of other users' queries started on the same warehouse during each long query.

    Subtracting the query owner's range totals from the totals for all users avoids a self-join on queries.
    A null ``counted_user`` marks the totals for all users.
    """
    span_keys = ["warehouse_id", "user_id", "query_start_time", "query_end_time"]
    metric_columns = ["neighbours", "waited", "waited_ms"]
    start = col("query_start_time")
    end = col("query_end_time")
    counted_user = explode(array(lit(None), "user_id"))
    wait_ms = when(col("queue_ms") >= NOTICEABLE_WAIT_MS, col("queue_ms"))

    queries = history.filter(
        all_not_null("warehouse_id", "user_id", "query_start_time")
    )
    long_queries = materialize(
        queries.filter(end >= shift_timestamp(start, min_duration)).select(
            "query_id", *span_keys
        )
    )
    ranges = long_queries.select(
        *span_keys, start.alias("range_start"), end.alias("range_end")
    )
    start_events = queries.withColumn(
        "queue_ms", metric_number("queue_time_ms")
    ).withColumns(
        {
            "at": start,
            "neighbours": lit(1),
            "waited": wait_ms.isNotNull().cast("int"),
            "waited_ms": wait_ms,
        }
    )
    range_totals = sum_over_ranges(
        ranges.withColumn("counted_user", counted_user),
        start_events.withColumn("counted_user", counted_user),
        ["warehouse_id", "counted_user"],
        metric_columns,
    )
    sign = when(isnull("counted_user"), 1).otherwise(-1)
    other_user_totals = range_totals.groupBy(*span_keys).agg(
        *[F.sum(sign * col(name)).alias(name) for name in metric_columns]
    )
    return join_lookup(long_queries, other_user_totals, span_keys, "inner").select(
        "query_id", *span_keys, *metric_columns
    )


def _auto_stop_minutes() -> Column:
    return when(col("auto_stop_mins") >= 0, col("auto_stop_mins")).otherwise(
        DEFAULT_AUTO_STOP_MINUTES
    )
