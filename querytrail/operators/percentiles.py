"""Exact percentiles of integer columns, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, shiftright, when

from querytrail.operators.ordered import with_running_aggregates

BAND_BITS = 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str, **percents: int
) -> DataFrame:
    """Return one row per group, with its non-null count in ``count_col`` and a column for each ``name=percent``.

    Uses the nearest-rank method: percentile p of n values has rank ceiling(p * n / 100), so 100 is the maximum.
    Spark's built-in exact percentile holds all of a group's values in one task's memory. This counts each value
    first, then derives ranks from cumulative counts over buckets of at most 65,536 distinct values.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    bucket = shiftright(value_col, BAND_BITS)
    ranked = with_running_aggregates(
        counts, keys, value_col, bucket, totals=True, _below=(F.sum, col("_rows"))
    )
    scaled_rank = (coalesce("_below", lit(0)) + col("_rows")) * 100
    total = col("_below_total")
    percentiles = [
        F.min(when(scaled_rank >= total * p, col(value_col))).alias(name)
        for name, p in percents.items()
    ]
    return ranked.groupBy(*keys).agg(F.max(total).alias(count_col), *percentiles)
