"""A source backed by the service's published log, which has one row per published version of each query."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from querytrail.clock import utc
from querytrail.folders import Folder
from querytrail.functions.quoting import quoted_name
from querytrail.operators.latest import (
    PUBLICATION_ORDER,
    greatest_per_query,
    get_latest_published,
)
from querytrail.operators.lookup import join_lookup
from querytrail.operators.records import log_out_of_range_timestamps
from querytrail.schema import RECORD_FIELDS, RECORD_SCHEMA
from querytrail.scratch import materialize
from querytrail.sources.request import FetchRequest

PUBLISHED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("seen_at", TimestampType()),
        *RECORD_SCHEMA.fields,
    ]
)

# To find each query's latest record, a task sorts its entire input, using about 1 KB per full record.
MAX_TASK_RECORDS = 250_000

_MARKER_FIELDS = ("query_id", *PUBLICATION_ORDER)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published log from Parquet with a fixed schema. Unknown fields are dropped and missing ones are null."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path)


def get_records_as_of(records: DataFrame, as_of: datetime, *fields: str) -> DataFrame:
    """Return each query's latest record published at or before ``as_of``, optionally selecting only ``fields``."""
    return get_latest_published(records.filter(col("seen_at") <= utc(as_of)), *fields)


@dataclass(frozen=True)
class PublishedLog:
    """Serves a request as the service would have at the request's ``as_of``, so past loads can be replayed."""

    records: DataFrame
    caller_id: int | None = None

    def current_user_id(self) -> int | None:
        return self.caller_id

    def fetch(self, request: FetchRequest, folder: Folder | None = None) -> DataFrame:
        """Return each query's latest record at the request's ``as_of``, if it matches the request.

        A later version may correct a query's start time, user or warehouse so that it no longer matches. Matching
        records are therefore read in full, and all records as markers (key and ordering columns) that can supersede
        them. A marker published before the first match supersedes nothing, so the scan can skip older records.

        A request for all new queries has matches throughout the log from its start time, so one scan yields both the
        matches and the markers for that range. Earlier markers are needed only if a match was published before it.
        """
        request = request.with_stored_ids(folder)
        seen_at = col("seen_at")
        visible = self.records.filter(seen_at <= utc(request.as_of))
        if not request.include_metrics:
            visible = visible.drop("metrics")
        scanned = request.matching(visible).withColumn("matches", lit(True))
        markers = visible.select(*_MARKER_FIELDS)
        log_out_of_range_timestamps(scanned)
        if request.takes_all_new_queries():
            start = utc(request.start)
            predicate = request.condition()
            scanned = _mask_unmatched_records(
                visible.filter(predicate | (seen_at >= start)), predicate
            )
            max_partition_rows, first_match_at = _get_scan_stats(scanned)
            markers = markers.filter((first_match_at < start) & (seen_at < start))
        else:
            max_partition_rows, first_match_at = _get_scan_stats(scanned)
        candidates = _limit_records_per_task(scanned, max_partition_rows).unionByName(
            markers, allowMissingColumns=True
        )
        candidates = candidates.filter(seen_at >= first_match_at)
        return request.raw_fields(
            greatest_per_query(candidates, [*PUBLICATION_ORDER, "matches"]).filter(
                "matches"
            )
        )

    def fetch_queries(self, query_ids: DataFrame, as_of: datetime) -> DataFrame:
        """Return the latest record at ``as_of`` for each ID in a single-column DataFrame, regardless of start time.

        The IDs are materialized first so that Spark can broadcast a small set and avoid shuffling the log.
        """
        lookup_ids = materialize(query_ids.toDF("query_id").dropna().distinct())
        return get_records_as_of(
            join_lookup(self.records, lookup_ids, ["query_id"], "left_semi"), as_of
        ).select(*RECORD_FIELDS)


def _mask_unmatched_records(records: DataFrame, predicate: Column) -> DataFrame:
    """Add a ``matches`` flag from ``predicate`` and null out the non-marker fields of unmatched records."""
    payload_columns = [name for name in records.columns if name not in _MARKER_FIELDS]
    masked_columns = [
        when(col("matches"), col(quoted_name(name))).alias(name)
        for name in payload_columns
    ]
    return records.withColumn("matches", predicate).select(
        *_MARKER_FIELDS, *masked_columns, "matches"
    )


def _get_scan_stats(records: DataFrame) -> tuple[int, Column]:
    """Return the largest partition's row count and the earliest matching ``seen_at`` (as a literal) in one pass."""
    first_match = F.min(when(col("matches"), unix_micros("seen_at"))).alias(
        "first_match"
    )
    partition_stats = records.groupBy(spark_partition_id()).agg(
        count("*").alias("records"), first_match
    )
    max_partition_rows, first_match_micros = partition_stats.agg(
        F.max("records"), F.min("first_match")
    ).first()
    return max_partition_rows or 0, timestamp_micros(
        lit(first_match_micros).cast("long")
    )


def _limit_records_per_task(records: DataFrame, max_partition_rows: int) -> DataFrame:
    """Split the scan so that each task keeps at most about ``MAX_TASK_RECORDS``, even if a row group is larger.

    A scan cannot split a row group, and a shuffle would move every version of every query. Instead, several tasks
    read the same input split, and each keeps one hash bucket of the query IDs.
    """
    if max_partition_rows <= MAX_TASK_RECORDS:
        return records
    num_buckets = math.ceil(max_partition_rows / MAX_TASK_RECORDS)
    bucket = pmod(xxhash64("query_id"), lit(num_buckets))
    return reduce(
        DataFrame.union,
        [records.filter(bucket == bucket_id) for bucket_id in range(num_buckets)],
    )
