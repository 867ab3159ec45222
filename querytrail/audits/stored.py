"""Validate the history table against data quality rules and reconcile it with its source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    sort_array,
    struct,
    when,
)

from querytrail.clock import HOUR, midnight, parse_period, utc
from querytrail.functions.fields import (
    has_ended,
    has_status,
    all_not_null,
    start_day,
    sum_or_zero,
)
from querytrail.functions.times import floor_to, shift_timestamp
from querytrail.operators.latest import get_latest_published
from querytrail.operators.lookup import join_lookup
from querytrail.operators.merge import merge_lower_bound
from querytrail.operators.records import to_history_rows
from querytrail.operators.resume import DEFAULT_BACKFILL, resume_at
from querytrail.schema import (
    HISTORY_COLUMNS,
    MAP_FIELDS,
    PLANS_STATES,
    STATEMENT_TYPES,
    STATUSES,
)
from querytrail.scratch import materialize
from querytrail.sources.published import get_records_as_of


def compute_daily_control_totals(history: DataFrame) -> DataFrame:
    """Compute control totals per start day. They must match before and after a rewrite such as a compaction."""
    return history.groupBy(start_day()).agg(
        count("*").alias("row_count"),
        count_distinct("query_id").alias("query_ids"),
        F.sum("duration").alias("total_duration"),
        sum_or_zero(array_size(map_keys("metrics"))).alias("metric_entries"),
        F.min("query_start_time").alias("first_start"),
        F.max("query_start_time").alias("last_start"),
    )


def count_rule_violations(
    history: DataFrame, users: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Count the rows violating each of ten data quality rules on keys, accepted values and timestamp order.

    Rows are pre-aggregated by user and warehouse to reduce the input to the lookup joins.
    """
    row_rules = {
        "no_query_id": isnull("query_id"),
        "no_start": isnull("query_start_time"),
        "unknown_status": ~has_status(*STATUSES),
        "unknown_statement_type": ~col("statement_type").isin(*STATEMENT_TYPES),
        "unknown_plans_state": ~col("plans_state").isin(*PLANS_STATES),
        "end_before_start": col("query_end_time") < col("query_start_time"),
        "ended_not_final": has_ended() & ~col("is_final").eqNullSafe(True),
    }
    lookup_rules = {
        "unknown_user": isnotnull("user_id") & isnull("user_listed"),
        "unknown_warehouse": isnotnull("warehouse_id") & isnull("warehouse_listed"),
    }
    rows_per_id = history.filter(all_not_null("query_id")).groupBy("query_id").count()
    totals = (
        history.groupBy("user_id", "warehouse_id")
        .agg(
            count("*").alias("rows"),
            *[
                count_if(is_violation).alias(name)
                for name, is_violation in row_rules.items()
            ],
        )
        .join(
            users.select("user_id", lit(True).alias("user_listed")), "user_id", "left"
        )
        .join(
            warehouses.select("warehouse_id", lit(True).alias("warehouse_listed")),
            "warehouse_id",
            "left",
        )
        .agg(
            sum_or_zero("rows").alias("checked"),
            *[sum_or_zero(name).alias(name) for name in row_rules],
            *[
                sum_or_zero(when(is_violation, col("rows"))).alias(name)
                for name, is_violation in lookup_rules.items()
            ],
        )
        .withColumn(
            "doubled_id",
            rows_per_id.filter(col("count") > 1).agg(sum_or_zero("count")).scalar(),
        )
    )
    return totals.unpivot("checked", None, "rule_name", "violations").select(
        "rule_name", "violations", "checked"
    )


def reconcile(
    history: DataFrame, records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the queries that are ``missing``, ``not_in_source``, duplicated (``doubled``) or ``stale`` in the table.

    A query is compared if its start time on either side is between ``start`` (inclusive) and ``end`` (exclusive).
    Both sides are deduplicated to one row per query before the join.
    """
    state = struct("status", "query_start_time", "query_end_time", "is_final")
    in_range = (col("query_start_time") >= utc(start)) & (
        col("query_start_time") < utc(end)
    )
    target_states = (
        history.filter(all_not_null("query_id"))
        .groupBy("query_id")
        .agg(
            count("*").alias("stored_rows"),
            F.max(state).alias("stored"),
            F.max(in_range).alias("stored_in_range"),
        )
    )
    latest_records = get_latest_published(
        records, "status", "query_start_time_ms", "query_end_time_ms", "is_final"
    )
    source_states = to_history_rows(latest_records).select(
        "query_id", state.alias("source"), in_range.alias("source_in_range")
    )
    finding = (
        when(isnull("stored"), "missing")
        .when(isnull("source"), "not_in_source")
        .when(col("stored_rows") > 1, "doubled")
        .when(col("stored") != col("source"), "stale")
    )
    return (
        target_states.join(source_states, "query_id", "full")
        .filter((col("stored_in_range") | col("source_in_range")) & finding.isNotNull())
        .select(
            "query_id",
            finding.alias("finding"),
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            col("source.status").alias("source_status"),
        )
    )


def gaps(
    history: DataFrame, records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find ranges to backfill: consecutive hours in which more than half of the source's queries are missing.

    Individual late arrivals are routine, whereas a load outage affects whole hours. Hours with no source queries
    neither start nor end a gap. The only window is unpartitioned but runs over just one row per hour.
    """
    query_start = col("query_start_time")
    stored_ids = (
        history.select("query_id").distinct().withColumn("is_stored", lit(True))
    )
    hourly_counts = (
        to_history_rows(get_latest_published(records, "query_start_time_ms"))
        .filter((query_start >= utc(start)) & (query_start < utc(end)))
        .join(stored_ids, "query_id", "left")
        .groupBy(floor_to(query_start, HOUR).alias("hour"))
        .agg(
            count("*").alias("queries"), count_if(isnull("is_stored")).alias("missing")
        )
    )
    in_gap = 2 * col("missing") > col("queries")
    return (
        hourly_counts.withColumn(
            "sound_hours", count_if(~in_gap).over(Window.orderBy("hour"))
        )
        .filter(in_gap)
        .groupBy("sound_hours")
        .agg(
            F.min("hour").alias("gap_start"),
            shift_timestamp(F.max("hour"), HOUR).alias("gap_end"),
            *[F.sum(name).alias(name) for name in ("queries", "missing")],
        )
        .drop("sound_hours")
    )


def preview_merge_changes(
    history: DataFrame, batch: DataFrame, start_time: datetime
) -> DataFrame:
    """Dry-run ``merge_history``, counting per column the values it would fill, clear, change or leave unchanged."""
    value_columns = [name for name in HISTORY_COLUMNS if name != "query_id"]

    def prepare_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        values = [
            sort_array(map_entries(name)).alias(name) if name in MAP_FIELDS else name
            for name in value_columns
        ]
        return df.filter(all_not_null("query_id")).select(
            "query_id", struct(*values).alias(alias)
        )

    def count_changes(name: str) -> Column:
        old = col(f"stored.{name}")
        new = col(f"batch.{name}")
        return struct(
            lit(name).alias("column_name"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("cleared"),
            count_if(old != new).alias("changed"),
        )

    candidates = history.filter(
        col("query_start_time") >= merge_lower_bound(start_time)
    )
    return (
        join_lookup(
            prepare_for_comparison(candidates, "stored"),
            prepare_for_comparison(batch, "batch"),
            ["query_id"],
            "inner",
        )
        .agg(
            array(*map(count_changes, value_columns)).alias("columns"),
            count("*").alias("pairs"),
        )
        .select(inline("columns"), "pairs")
        .withColumn(
            "unchanged", col("pairs") - col("filled") - col("cleared") - col("changed")
        )
        .drop("pairs")
    )


def compute_warehouse_backlog(
    history: DataFrame,
    records: DataFrame,
    now: datetime,
    backfill_period: str = DEFAULT_BACKFILL,
) -> DataFrame:
    """Return each warehouse's resume point, counting the queries a load would fetch and missing ones it would skip."""
    resume_points = history.filter(all_not_null("warehouse_id")).groupBy("warehouse_id")
    resume_points = materialize(
        resume_points.agg(resume_at(now, backfill_period).alias("resume_at"))
    )
    backfill_start = lit(midnight(now) - parse_period(backfill_period))
    stored_ids = (
        history.select("query_id").distinct().withColumn("is_stored", lit(True))
    )
    source_rows = to_history_rows(
        get_records_as_of(records, now, "warehouse_id", "query_start_time_ms")
    )
    source_rows = join_lookup(
        source_rows.filter(all_not_null("warehouse_id")).join(
            stored_ids, "query_id", "left"
        ),
        resume_points,
        ["warehouse_id"],
    )
    query_start = col("query_start_time")
    is_missing = isnull("is_stored")
    in_load_range = query_start.between(col("resume_at"), utc(now))
    return (
        source_rows.withColumn("resume_at", coalesce("resume_at", backfill_start))
        .unionByName(resume_points, allowMissingColumns=True)
        .groupBy("warehouse_id", "resume_at")
        .agg(
            count_if(in_load_range).alias("to_fetch"),
            count_if(in_load_range & is_missing).alias("missing_reached"),
            count_if((query_start < col("resume_at")) & is_missing).alias(
                "missing_skipped"
            ),
        )
    )
