"""Estimate load sizes in advance: the record and page counts for a time range or a submitted request."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    least,
    lit,
    regexp_extract,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from querytrail.clock import HOUR, midnight, utc
from querytrail.functions.fields import all_not_null
from querytrail.functions.times import from_epoch_ms, to_micros
from querytrail.operators.lookup import join_lookup
from querytrail.operators.ordered import exclusive_end, sum_over_ranges
from querytrail.scratch import materialize
from querytrail.sources.published import get_records_as_of
from querytrail.sources.request import page_count

_SUBMITTED_PERIOD = r"\A([0-9]{1,4}) (hour|day)s?\z"


def estimate_slice_sizes(
    records: DataFrame, start: datetime, now: datetime, width: timedelta
) -> DataFrame:
    """Split the range from ``start`` to ``now`` into time slices, and count the records and pages in each.

    Slices are start-inclusive and end-exclusive, except that the last also includes ``now``. Every visible record
    in the range therefore falls in exactly one slice. Empty slices are included.
    """
    slice_count = max(1, math.ceil((utc(now) - utc(start)) / width))
    origin = unix_micros(lit(utc(start)))
    end = lit(utc(now))
    slice_idx = least(
        floor((unix_micros("at") - origin) / to_micros(width)), lit(slice_count - 1)
    )
    slice_stats = (
        get_records_as_of(records, now, "query_start_time_ms")
        .withColumn("at", from_epoch_ms("query_start_time_ms"))
        .filter(col("at").between(utc(start), utc(now)))
        .groupBy(slice_idx.alias("id"))
        .agg(
            count("*").alias("records"),
            F.min(struct("at", "query_id"))["query_id"].alias("first_query_id"),
            F.max(struct("at", "query_id"))["query_id"].alias("last_query_id"),
        )
    )
    slices = (
        records.sparkSession.range(slice_count)
        .join(slice_stats, "id", "left")
        .fillna({"records": 0})
    )
    return slices.select(
        timestamp_micros(origin + col("id") * to_micros(width)).alias("slice_start"),
        least(timestamp_micros(origin + (col("id") + 1) * to_micros(width)), end).alias(
            "slice_end"
        ),
        "records",
        page_count(col("records")).alias("pages"),
        "first_query_id",
        "last_query_id",
    )


def validate_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Resolve each request's settings for a new table into a time range, filters and a validation ``outcome``.

    The outcome is the first match among ``no_name``, ``no_user``, ``no_range`` and ``ok``.
    """
    is_incremental = coalesce("incremental_load", lit(True))
    only_current_user = coalesce("only_current_user", lit(False))
    amount = regexp_extract("backfill_period", _SUBMITTED_PERIOD, 1).try_cast("long")
    hours = amount * when(col("backfill_period").contains("day"), 24).otherwise(1)
    backfill_start = timestamp_micros(
        unix_micros(lit(midnight(now))) - hours * to_micros(HOUR)
    )
    start = when(is_incremental, backfill_start).otherwise(col("start_time"))
    end = when(is_incremental, lit(utc(now))).otherwise(col("end_time"))
    name_parts = array("catalog_name", "schema_name", "table_name")
    outcome = (
        when(exists(name_parts, lambda name: name.isNull() | (name == "")), "no_name")
        .when(only_current_user & (coalesce("caller_id", lit(0)) == 0), "no_user")
        .when(start.isNull() | end.isNull(), "no_range")
        .otherwise("ok")
    )
    return requests.select(
        "request_id",
        outcome.alias("outcome"),
        start.alias("start_time"),
        end.alias("end_time"),
        when(only_current_user, array("caller_id"))
        .otherwise(col("user_ids"))
        .alias("user_ids"),
        "warehouse_ids",
    )


def estimate_request_sizes(
    requests: DataFrame, records: DataFrame, now: datetime
) -> DataFrame:
    """Return each request's validation outcome and, if valid, the number of queries and pages it would fetch.

    All requests share one pass over the records. Each request is exploded into (user, warehouse) join keys,
    with null as a wildcard, and each record is counted under the four key combinations it matches.
    """
    validated = materialize(validate_requests(requests, now))
    ranges = (
        validated.filter(col("outcome") == "ok")
        .withColumn("user_id", explode(_filter_ids_or_null("user_ids")))
        .withColumn("warehouse_id", explode(_filter_ids_or_null("warehouse_ids")))
        .withColumns(
            {
                "range_start": col("start_time"),
                "range_end": exclusive_end(col("end_time")),
            }
        )
        .select("request_id", "user_id", "warehouse_id", "range_start", "range_end")
    )
    query_starts = (
        get_records_as_of(
            records, now, "query_start_time_ms", "user_id", "warehouse_id"
        )
        .select(
            "user_id",
            "warehouse_id",
            from_epoch_ms("query_start_time_ms").alias("at"),
            lit(1).alias("queries"),
        )
        .filter(all_not_null("at"))
        .withColumn("user_id", explode(array_distinct(array("user_id", lit(None)))))
        .withColumn(
            "warehouse_id", explode(array_distinct(array("warehouse_id", lit(None))))
        )
    )
    join_keys = ["user_id", "warehouse_id"]
    matched_starts = join_lookup(
        query_starts, ranges.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    totals = sum_over_ranges(ranges, matched_starts, join_keys, ["queries"])
    counts = totals.groupBy("request_id").agg(F.sum("queries").alias("queries"))
    query_count = when(col("outcome") == "ok", coalesce("queries", lit(0)))
    return validated.join(counts, "request_id", "left").select(
        "request_id",
        "outcome",
        query_count.alias("queries"),
        page_count(query_count).alias("pages"),
    )


def _filter_ids_or_null(ids_col: str) -> Column:
    """Return the distinct non-null ids to filter on, or a single null (no filter) if the array is null or empty."""
    return when(size(ids_col) > 0, array_distinct(array_compact(ids_col))).otherwise(
        array(lit(None))
    )
