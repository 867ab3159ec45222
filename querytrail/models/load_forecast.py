"""Forecast the hourly query count per environment."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from querytrail.clock import DAY, HOUR, utc
from querytrail.functions.fields import all_not_null
from querytrail.functions.times import floor_to, to_micros, utc_day, utc_hour

PROFILE_WEIGHT_IN_WEEKS = 8


def forecast_load(
    history: DataFrame,
    warehouses: DataFrame,
    train_from: datetime,
    origin: datetime,
    horizon: timedelta = 7 * DAY,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count for each hour from ``origin``, trained on the preceding hours.

    Load has weekly seasonality, so the forecast is the mean for that hour of the week. A mean over a few weeks is
    noisy, so it is shrunk towards that hour's mean across all weekdays or all weekend days, a prior weighted
    as eight weeks of observations. ``train_from`` and ``origin`` must be aligned to the hour.
    """
    start = col("query_start_time")
    hour = col("hour_start")
    train_start, origin, end = utc(train_from), utc(origin), utc(origin) + horizon
    counts = (
        history.filter((start >= train_start) & (start < end))
        .groupBy("warehouse_id", floor_to(start, HOUR).alias("hour_start"))
        .agg(count("*").alias("actual"))
        .join(warehouses.filter(all_not_null("environment")), "warehouse_id")
        .select("environment", hour, "actual")
    )
    offsets = sequence(
        unix_micros(lit(train_start)),
        unix_micros(lit(end - HOUR)),
        lit(to_micros(HOUR)),
    )
    hour_spine = explode(transform(offsets, timestamp_micros)).alias("hour_start")
    zeros = (
        counts.select("environment")
        .distinct()
        .select("environment", hour_spine, lit(0).alias("actual"))
    )
    series = (
        counts.unionByName(zeros)
        .groupBy("environment", hour)
        .agg(F.sum("actual").alias("actual"))
    )

    train_actual = when(hour < origin, col("actual"))
    weekday = F.weekday(utc_day(hour))

    def window_by(*partition_cols: Column) -> WindowSpec:
        return Window.partitionBy("environment", *partition_cols)

    profile = coalesce(
        avg(train_actual).over(window_by(utc_hour(hour), weekday >= 5)), col("level")
    )
    hour_of_week_window = window_by(utc_hour(hour), weekday)
    observed_sum = coalesce(F.sum(train_actual).over(hour_of_week_window), lit(0))
    weeks = count(train_actual).over(hour_of_week_window)
    return (
        series.withColumn("level", avg(train_actual).over(window_by()))
        .filter(col("level") > 0)
        .withColumn(
            "forecast",
            (observed_sum + PROFILE_WEIGHT_IN_WEEKS * profile)
            / (weeks + PROFILE_WEIGHT_IN_WEEKS),
        )
        .filter(hour >= origin)
        .drop("level")
    )
