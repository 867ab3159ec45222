"""Compute the resume point of an incremental load.

The table is the only state. A load resumes from the oldest open query so that its final state is fetched,
ignoring open queries that started before the lookback window. With no open query, it resumes from the latest
start time, and an empty table is backfilled. Lookback and backfill periods are measured from UTC midnight.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    when,
)

from querytrail.clock import DAY, midnight, parse_period, utc
from querytrail.functions.fields import is_open, start_day
from querytrail.functions.times import to_micros, utc_day

LOOKBACK_DAYS = 3
DEFAULT_BACKFILL = "7 days"


def lookback_start(now: datetime) -> datetime:
    """Return the earliest start time at which an open query still affects the resume point."""
    return midnight(now) - LOOKBACK_DAYS * DAY


def resume_at(now: datetime, backfill_period: str = DEFAULT_BACKFILL) -> Column:
    """Return an aggregate expression for the resume point, for use on a whole table or per group."""
    start = col("query_start_time")
    oldest_open = F.min(when(is_open() & (start >= lookback_start(now)), start))
    return coalesce(
        oldest_open, F.max(start), lit(midnight(now) - parse_period(backfill_period))
    )


def resume_points(
    history: DataFrame, start_date: date, end_date: date, backfill_days: int = 7
) -> DataFrame:
    """Return the resume point and the rule applied for a midnight load on each date in the inclusive range.

    The table is scanned once and aggregated by day. Each daily summary then contributes to all later dates.
    """
    start = col("query_start_time")
    as_of = col("as_of")
    day_before_lookback = lit(start_date - (LOOKBACK_DAYS + 1) * DAY)
    daily_summaries = (
        history.filter(start < utc(end_date.isoformat()))
        .groupBy(greatest(start_day(), day_before_lookback).alias("day"))
        .agg(
            F.min(when(is_open(), start)).alias("open_start"),
            F.max(start).alias("latest_start"),
        )
    )
    later_dates = sequence(greatest(date_add("day", 1), lit(start_date)), lit(end_date))
    offsets = history.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("as_of")
    )
    state_by_date = (
        daily_summaries.withColumn("as_of", explode(later_dates))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            F.min(
                when(datediff(as_of, "day") <= LOOKBACK_DAYS, col("open_start"))
            ).alias("open_start"),
            F.max("latest_start").alias("latest_start"),
        )
    )
    backfill_start = timestamp_micros(
        (unix_date(as_of) - backfill_days) * to_micros(DAY)
    )
    rule = (
        when(isnotnull("open_start"), "open")
        .when(isnotnull("latest_start"), "latest")
        .otherwise("backfill")
    )
    resume_time = coalesce("open_start", "latest_start", backfill_start)
    return state_by_date.withColumns(
        {
            "resume_at": resume_time,
            "resume_rule": rule,
            "bound_day": utc_day(resume_time),
        }
    )
