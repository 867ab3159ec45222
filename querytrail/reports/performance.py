"""Query latency and execution metric reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from querytrail.functions.fields import (
    from_result_cache,
    has_status,
    metric_number,
    all_not_null,
    start_day,
    sum_or_zero,
)
from querytrail.functions.times import week_start
from querytrail.operators.percentiles import exact_percentiles

_NUMERIC_TEXT = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"


def latency_percentiles(history: DataFrame) -> DataFrame:
    """Compute exact duration percentiles of finished queries per warehouse and statement type."""
    finished = history.filter(has_status("FINISHED") & (col("duration") >= 0))
    return exact_percentiles(
        finished,
        ["warehouse_id", "statement_type"],
        "duration",
        "queries",
        p50_ms=50,
        p95_ms=95,
        p99_ms=99,
        max_ms=100,
    )


def slowest_queries(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` slowest distinct queries per warehouse and day, with their share of its total duration.

    Spark applies the row number limit within each task before the shuffle, so a busy day does not cause skew.
    """
    group_keys = ["warehouse_id", "start_day"]
    queries = (
        history.filter(all_not_null("query_id", "warehouse_id", "query_start_time"))
        .filter(col("duration") > 0)
        .groupBy("warehouse_id", start_day(), "query_id")
        .agg(F.max("duration").alias("duration"))
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("duration"), "query_id")
    )
    return (
        queries.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(
            queries.groupBy(*group_keys).agg(F.sum("duration").alias("day_total")),
            group_keys,
        )
        .select(
            *group_keys,
            "place",
            "query_id",
            "duration",
            (col("duration") / col("day_total")).alias("day_share"),
        )
    )


def metric_summary(history: DataFrame) -> DataFrame:
    """Compute summary statistics per statement type and metric. Non-numeric values are only counted."""
    numeric_value = when(col("value").rlike(_NUMERIC_TEXT), col("value").cast("double"))
    return (
        history.select("statement_type", explode("metrics").alias("metric", "value"))
        .withColumn("number", numeric_value)
        .groupBy("statement_type", "metric")
        .agg(
            count("*").alias("entries"),
            count("number").alias("numeric_entries"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("avg_value"),
        )
    )


def scan_efficiency(history: DataFrame) -> DataFrame:
    """Summarize cache usage, file pruning and spill of finished SELECTs per warehouse and week.

    Each ratio includes only rows where both the numerator and the denominator are non-null.
    """
    metric_names = (
        "read_cache_bytes",
        "read_bytes",
        "pruned_files_count",
        "read_files_count",
        "spill_to_disk_bytes",
    )
    cache_bytes, read_bytes, pruned_files, read_files, spill_bytes = map(
        col, metric_names
    )

    def compute_ratio(part: Column, total: Column) -> Column:
        has_both = part.isNotNull() & total.isNotNull()
        return try_divide(
            F.sum(when(has_both, part.cast("double"))),
            F.sum(when(has_both, total.cast("double"))),
        )

    return (
        history.filter(
            has_status("FINISHED")
            & (col("statement_type") == "SELECT")
            & isnotnull("query_start_time")
        )
        .withColumns({name: metric_number(name) for name in metric_names})
        .groupBy("warehouse_id", week_start(start_day()).alias("week_start"))
        .agg(
            count("*").alias("queries"),
            count_if(from_result_cache()).alias("result_cache_hits"),
            compute_ratio(cache_bytes, read_bytes).alias("cache_share"),
            compute_ratio(pruned_files, pruned_files + read_files).alias(
                "pruned_share"
            ),
            count_if(spill_bytes > 0).alias("spilled_queries"),
            sum_or_zero(spill_bytes).alias("spill_bytes"),
        )
    )
