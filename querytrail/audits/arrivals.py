"""Audit arrival lag and status changes in the published log, which an upserted table does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    unix_millis,
)

from querytrail.clock import HOUR
from querytrail.functions.fields import has_ended, is_open, all_not_null
from querytrail.functions.times import floor_to
from querytrail.operators.latest import PUBLICATION_ORDER
from querytrail.operators.lookup import join_lookup
from querytrail.operators.ordered import with_range_buckets, with_running_aggregates
from querytrail.operators.percentiles import exact_percentiles
from querytrail.scratch import materialize


def compute_arrival_lag(records: DataFrame) -> DataFrame:
    """Compute the lag from query start to first publication and the out-of-order count for each warehouse.

    A query is out of order (``overtaken``) if one that started later was published before it. A load resuming from the
    latest start time can miss such a query, so these metrics show how much ``overlap`` the load needs. The start-time
    high-water mark is a running maximum within each hour, so the global pass handles only one row per hour.
    """
    first_record = F.min(
        struct(
            *PUBLICATION_ORDER,
            col("query_start_time_ms").alias("start"),
            "warehouse_id",
        )
    )
    valid_records = records.filter(
        isnotnull("query_id") & (col("query_start_time_ms") > 0)
    )
    arrivals = materialize(
        valid_records.groupBy("query_id")
        .agg(first_record.alias("first"))
        .select("first.*")
        .drop("record_id")
    )

    max_starts = arrivals.groupBy("seen_at").agg(F.max("start").alias("start"))
    watermarks = with_running_aggregates(
        max_starts,
        [],
        "seen_at",
        floor_to("seen_at", HOUR),
        frontier=(F.max, col("start")),
    )
    out_of_order_counts = (
        join_lookup(arrivals, watermarks.drop("start"), ["seen_at"], "inner")
        .groupBy("warehouse_id")
        .agg(count_if(col("frontier") > col("start")).alias("overtaken"))
    )
    lags = arrivals.withColumn("lag", unix_millis("seen_at") - col("start"))
    lag_stats = exact_percentiles(
        lags,
        ["warehouse_id"],
        "lag",
        "queries",
        lag_p50_ms=50,
        lag_p99_ms=99,
        lag_max_ms=100,
    )
    return join_lookup(
        lag_stats, out_of_order_counts, ["warehouse_id"], "inner"
    ).select(
        "warehouse_id", "queries", "overtaken", "lag_p50_ms", "lag_p99_ms", "lag_max_ms"
    )


def build_status_timeline(records: DataFrame) -> DataFrame:
    """Return one row per query status interval, flagged ``reopened`` if the query is open again after ending.

    A query can have any number of records, so they are split into equal-sized range buckets regardless of query to
    avoid skew. Status runs are computed per bucket, then renumbered for the few queries that span a bucket boundary.
    """
    states = (
        records.filter(all_not_null("query_id"))
        .select("query_id", *PUBLICATION_ORDER, "status")
        .distinct()
    )
    runs = materialize(
        _aggregate_status_runs(
            with_range_buckets(states, "query_id", *PUBLICATION_ORDER)
        )
    )
    # Safe to broadcast: there is at most one boundary row per shuffle partition.
    numbered_runs = runs.join(
        broadcast(_get_range_boundary_state(runs)), ["query_id", "range_no"], "left"
    ).select(
        "query_id",
        (col("run_no") + coalesce("runs_before", lit(0))).cast("int").alias("state_no"),
        "status",
        "valid_from",
        "valid_to",
        "records",
        (is_open() & (col("has_ended") | col("ended_before").eqNullSafe(True))).alias(
            "reopened"
        ),
        ((col("run_no") == 1) & ~col("continues")).alias("closes_previous"),
        "previous_status",
    )
    boundary_end_times = numbered_runs.filter("closes_previous").select(
        "query_id",
        (col("state_no") - 1).alias("state_no"),
        col("previous_status").alias("status"),
        col("valid_from").alias("valid_to"),
    )
    return (
        numbered_runs.unionByName(boundary_end_times, allowMissingColumns=True)
        .groupBy("query_id", "state_no", "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("records").alias("records"),
            F.max("reopened").alias("reopened"),
        )
    )


def _aggregate_status_runs(states: DataFrame) -> DataFrame:
    bucket_window = Window.partitionBy("query_id", "range_no")
    record_window = bucket_window.orderBy(*PUBLICATION_ORDER)
    run_window = bucket_window.orderBy("run_no")
    status_changed = (
        ~lag(struct("status")).over(record_window).eqNullSafe(struct("status"))
    )
    return (
        states.withColumn("run_no", count_if(status_changed).over(record_window))
        .groupBy("query_id", "range_no", "run_no", "status")
        .agg(F.min("seen_at").alias("valid_from"), count("*").alias("records"))
        .withColumns(
            {
                "valid_to": lead("valid_from").over(run_window),
                "has_ended": F.max(has_ended()).over(run_window),
            }
        )
    )


def _get_range_boundary_state(runs: DataFrame) -> DataFrame:
    """Return the state carried over from earlier buckets for each bucket that starts partway through a query."""
    run = struct("query_id", "run_no", "status", "has_ended")
    boundary_runs = (
        runs.groupBy("range_no")
        .agg(array(F.min(run), F.max(run)).alias("edges"))
        .select("range_no", posexplode("edges").alias("side", "run"))
    )
    query_window = Window.partitionBy("run.query_id").orderBy("range_no", "side")
    is_continuation = col("previous.status").eqNullSafe(col("run.status"))
    return (
        boundary_runs.withColumn("previous", lag("run").over(query_window))
        .filter((col("side") == 0) & isnotnull("previous"))
        .select(
            "run.query_id",
            "range_no",
            is_continuation.alias("continues"),
            col("previous.status").alias("previous_status"),
            F.sum(col("previous.run_no") - is_continuation.cast("int"))
            .over(query_window)
            .alias("runs_before"),
            F.max("previous.has_ended").over(query_window).alias("ended_before"),
        )
    )
