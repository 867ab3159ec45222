"""Ordered per-key computations that avoid sorting all of a key's rows in one task.

A window partitioned only by warehouse or user would send a skewed key to a single task. These operators
partition by key and bucket, where a bucket is a range of the ordering column, such as a minute. State is carried
between buckets by a second window over one summary row per bucket. Time resolution bounds both windows regardless
of row count: a minute has 60,000 milliseconds, and a month has about 45,000 minutes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from querytrail.clock import MICROSECOND, MINUTE
from querytrail.functions.times import floor_to, shift_timestamp
from querytrail.operators.lookup import join_lookup

RunningAggregate = tuple[Callable[[str], Column], Column]


def preceding_rows_window(
    keys: Sequence[Column | str], *order: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_range_buckets(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``range_no``, a bucket ID that splits a non-time ordering into ranges with similar row counts.

    Range boundaries are sampled and vary between evaluations, so materialize the result before reusing the IDs.
    """
    return df.repartitionByRange(*order).withColumn("range_no", spark_partition_id())


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    totals: bool = False,
    **specs: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate over the key's preceding rows for each ``name=(F.sum | F.max | F.min, values)``.

    The first row of each key gets null. With ``totals``, ``<name>_total`` aggregates all of the key's rows.
    ``df`` must have one row per key and non-null ``order`` value, and ``bucket`` must be non-decreasing in
    ``order``, so a bucket's row count is bounded by the number of values in its range.

    Each bucket gets a seed row holding the aggregate of all earlier buckets. Its order value is null,
    so it sorts first and is included in the window within the bucket.
    """
    df = df.withColumns(
        {"_bucket": bucket, **{name: values for name, (_, values) in specs.items()}}
    )
    aggregates = {name: agg_func(name) for name, (agg_func, _) in specs.items()}
    total_exprs = {
        f"{name}_total": expr.over(Window.partitionBy(*keys))
        for name, expr in aggregates.items()
        if totals
    }
    seed_rows = (
        df.groupBy(*keys, "_bucket")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .withColumns(
            {
                name: expr.over(preceding_rows_window(keys, "_bucket"))
                for name, expr in aggregates.items()
            }
            | total_exprs
        )
        .dropna(how="all", subset=[*aggregates, *total_exprs])
    )
    bucket_window = preceding_rows_window([*keys, "_bucket"], asc_nulls_first(order))
    window_exprs = aggregates | {name: first(name) for name in total_exprs}
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(bucket_window) for name, expr in window_exprs.items()}
        )
        .filter(col(order).isNotNull())
        .drop("_bucket")
    )


def with_period_start(
    intervals: DataFrame, keys: Sequence[str], bucket_width: timedelta
) -> DataFrame:
    """Add ``period_start``, the start of the period formed by merging a key's overlapping or adjacent intervals.

    ``intervals`` must have non-null keys and the timestamps ``span_start`` and ``span_end``. Intervals are merged
    within each bucket first. A period starting at or before the latest end in earlier buckets extends their last one.
    """
    start = col("span_start")
    local_start = col("_local_start")
    bucket_keys = [*keys, "_bucket"]
    is_new_period = coalesce(
        start > F.max("span_end").over(preceding_rows_window(bucket_keys, start)),
        lit(True),
    )
    local_periods = (
        intervals.withColumn("_bucket", floor_to(start, bucket_width))
        .withColumn("_opens", when(is_new_period, start))
        .withColumn(
            "_local_start",
            F.max("_opens").over(Window.partitionBy(*bucket_keys).orderBy(start)),
        )
    )
    prior_buckets = preceding_rows_window(keys, "_bucket")
    extends_prior = local_start <= col("_reach")
    bucket_state = (
        local_periods.groupBy(*bucket_keys)
        .agg(
            F.max("span_end").alias("span_end"),
            F.max(local_start).alias("_local_start"),
        )
        .withColumn("_reach", F.max("span_end").over(prior_buckets))
        .withColumn(
            "_open_since",
            F.max(when(extends_prior, None).otherwise(local_start)).over(prior_buckets),
        )
        .select(*bucket_keys, "_reach", "_open_since")
    )
    period_start = when(extends_prior, col("_open_since")).otherwise(local_start)
    return local_periods.join(bucket_state, bucket_keys).select(
        *intervals.columns, period_start.alias("period_start")
    )


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    strictly_later: bool,
) -> DataFrame:
    """Forward as-of join each row to its key's first event within ``tolerance``, as the struct ``next_event``.

    Both sides must have non-null ``keys`` and ``time_col``. The struct holds the event's time and its other columns,
    which break ties in column order. It is null if no event matches. Buckets are ``tolerance`` wide, which avoids
    a range join: the match is either later in the row's own bucket or the first event of the next.
    """
    event = struct(
        time_col, *[name for name in events.columns if name not in (*keys, time_col)]
    )
    bucket = floor_to(time_col, tolerance)
    event_buckets = array(
        struct(bucket.alias("_bucket"), col(time_col).alias("_at")),
        struct(
            shift_timestamp(bucket, -tolerance).alias("_bucket"), bucket.alias("_at")
        ),
    )
    candidates = events.select(*keys, event.alias("next_event"), inline(event_buckets))
    probes = df.select(
        *keys,
        bucket.alias("_bucket"),
        col(time_col).alias("_at"),
        lit(True).alias("_asked"),
    )
    desc_window = Window.partitionBy(*keys, "_bucket").orderBy(desc("_at"))
    lookahead = desc_window.rowsBetween(
        Window.unboundedPreceding, -1 if strictly_later else Window.currentRow
    )
    matches = (
        join_lookup(
            candidates,
            probes.select(*keys, "_bucket").distinct(),
            [*keys, "_bucket"],
            "left_semi",
        )
        .unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys, "_bucket", "_at")
        .agg(F.min("next_event").alias("next_event"), F.max("_asked").alias("_asked"))
        .select(
            *keys,
            col("_at").alias(time_col),
            "_asked",
            F.min("next_event").over(lookahead).alias("next_event"),
        )
        .filter(
            col("_asked")
            & (col("next_event")[time_col] <= shift_timestamp(time_col, tolerance))
        )
    )
    return join_lookup(df, matches, [*keys, time_col]).select(*df.columns, "next_event")


def sum_over_ranges(
    ranges: DataFrame, events: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each distinct row of ``ranges``, sum ``sum_cols`` over the events with the same key in that range.

    ``range_start`` is inclusive, ``range_end`` is exclusive, and ``at`` is the event timestamp.
    Key matching is null-safe. Each total is the difference between the running sums at the two boundaries,
    which avoids a range join: cost scales with ranges plus events rather than their product.
    """
    bounds = array(
        struct(col("range_start").alias("at"), lit(-1).alias("_sign")),
        struct(greatest("range_start", "range_end").alias("at"), lit(1).alias("_sign")),
    )
    event_sums = events.groupBy(*keys, "at").agg(
        lit(True).alias("_is_event"), *[F.sum(c).alias(c) for c in sum_cols]
    )
    probes = ranges.select(
        *keys, explode(bounds["at"]).alias("at"), lit(False).alias("_is_event")
    ).distinct()
    points = event_sums.unionByName(probes, allowMissingColumns=True).withColumn(
        "_order", struct("at", "_is_event")
    )
    specs = {name: (F.sum, col(name)) for name in sum_cols}
    running_sums = with_running_aggregates(
        points, keys, "_order", floor_to("at", MINUTE), **specs
    ).filter(~col("_is_event"))
    return (
        join_lookup(
            ranges.distinct().select("*", inline(bounds)),
            running_sums,
            [*keys, "at"],
            "inner",
        )
        .groupBy(*ranges.columns)
        .agg(
            *[
                F.sum(col("_sign") * coalesce(name, lit(0))).alias(name)
                for name in sum_cols
            ]
        )
    )


def exclusive_end(inclusive_end: Column) -> Column:
    """Convert an inclusive end timestamp to an exclusive ``range_end``."""
    return shift_timestamp(inclusive_end, MICROSECOND)
