"""Column expressions for history row fields, including query status and numeric metrics stored as strings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from querytrail.functions.times import utc_day
from querytrail.schema import ENDED_STATUSES, OPEN_STATUSES


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown to Parquet scans."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def has_status(*statuses: str) -> Column:
    """Check whether status exactly matches one of ``statuses``. A null status returns false rather than null."""
    return col("status").isNotNull() & col("status").isin(*statuses)


def is_open() -> Column:
    return has_status(*OPEN_STATUSES)


def has_ended() -> Column:
    return has_status(*ENDED_STATUSES)


def status_rank() -> Column:
    """Rank the status in lifecycle order: 0 for queued, 1 for running and 2 for any other status."""
    return when(has_status("QUEUED"), 0).when(has_status("RUNNING"), 1).otherwise(2)


def missing_key_reason(query_id: Column, start_time: Column) -> Column:
    """Return a record's rejection reason, or null. Later upserts need both an id and a start time to match it."""
    return when(query_id.isNull(), "no_query_id").when(start_time.isNull(), "no_start")


def start_day() -> Column:
    """Return the query's UTC start date, aliased as ``start_day``."""
    return utc_day("query_start_time").alias("start_day")


def valid_duration() -> Column:
    """Return the duration, or null if it is negative due to clock drift."""
    return when(col("duration") >= 0, col("duration"))


def metric_text(name: str) -> Column:
    return col("metrics")[name]


def metric_number(name: str) -> Column:
    """Parse a counter metric as a long. Values that are not 1 to 15 digits, like "n/a", "-1" or "2.5", become null."""
    return when(
        metric_text(name).rlike(r"\A[0-9]{1,15}\z"), metric_text(name).cast("long")
    )


def from_result_cache() -> Column:
    return metric_text("result_from_cache").eqNullSafe("true")


def billing_rate() -> Column:
    """Return a warehouse's units per hour, or null if the rate is not finite and positive."""
    rate = col("units_per_hour")
    return when((rate > 0) & (rate < float("inf")), rate)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
