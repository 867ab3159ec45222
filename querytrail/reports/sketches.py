"""Approximate aggregations using sketches whose size does not depend on the number of queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from querytrail.clock import DAY
from querytrail.functions.fields import has_status, all_not_null, sum_or_zero
from querytrail.functions.times import floor_to, utc_day, week_start
from querytrail.tables import Target, TimeTable

# Quantile sketches have a rank error of about 0.3%, and distinct counts have a standard error of 0.8%.
KLL_K = 1024
HLL_BITS = 14

_MERGE_SHARDS = 256


class DailySketches:
    """A table with one row of mergeable sketches per warehouse and day, built by ``summarize``."""

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = TimeTable(spark, target, "day_start")
        self._summarize = summarize

    def update(self, history: DataFrame) -> None:
        """Overwrite the sketches for the days in ``history``, which must contain all rows for those days."""
        sketches = self._summarize(history)
        self.table.create(sketches.schema)
        self.table.overwrite_periods(sketches)

    def read(self) -> DataFrame:
        return self.table.read()


def duration_sketches(history: DataFrame) -> DataFrame:
    """Build a KLL sketch of finished query durations per warehouse and day."""
    finished = history.filter(has_status("FINISHED") & (col("duration") >= 0))
    return _aggregate_daily(
        finished, kll_sketch_agg_bigint("duration", KLL_K).alias("durations")
    )


def weekly_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate duration percentiles per warehouse and week from the output of ``duration_sketches``."""
    weekly_sketches = sketches.groupBy(
        "warehouse_id", week_start(utc_day("day_start")).alias("week_start")
    ).agg(
        F.sum("queries").alias("queries"),
        kll_merge_agg_bigint("durations", KLL_K).alias("durations"),
    )
    estimates = {
        f"p{p}_ms": kll_sketch_get_quantile_bigint("durations", lit(p / 100))
        for p in (50, 90, 99)
    }
    return weekly_sketches.withColumns(estimates).drop("durations")


def distinct_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of users and query texts per warehouse and day.

    Query texts are hashed first because the sketch ignores empty strings.
    """
    text_hash = when(isnotnull("query_text"), xxhash64("query_text"))
    return _aggregate_daily(
        history.filter(all_not_null("warehouse_id")),
        hll_sketch_agg("user_id", HLL_BITS).alias("users"),
        hll_sketch_agg(text_hash, HLL_BITS).alias("texts"),
    )


def distinct_usage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and texts from ``distinct_sketches``, per warehouse and overall (null warehouse ID)."""
    sketch_columns = ("users", "texts")
    aggs = [
        sum_or_zero("queries").alias("queries"),
        *[hll_union_agg(name).alias(name) for name in sketch_columns],
    ]
    per_warehouse = sketches.groupBy("warehouse_id").agg(*aggs)
    with_grand_total = per_warehouse.unionByName(
        per_warehouse.agg(*aggs), allowMissingColumns=True
    )
    return with_grand_total.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def heavy_statements(history: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the query texts that account for at least ``1 / one_in`` of all runs, with their run counts.

    Counting every text would shuffle nearly all of them. The first pass builds a frequent-items sketch of their
    hashes, merged in two stages. Its error is below half the threshold, so the top ``2 * one_in`` items include
    every heavy hitter. The second pass counts only those candidates, so the reported counts are exact.
    """
    texts = history.filter(all_not_null("query_text")).select(
        "query_text", xxhash64("query_text").alias("item")
    )
    max_items_tracked = lit(16 * one_in)
    candidates = (
        texts.withColumn("shard", pmod(spark_partition_id(), lit(_MERGE_SHARDS)))
        .groupBy("shard")
        .agg(
            call_function("approx_top_k_accumulate", "item", max_items_tracked).alias(
                "sketch"
            )
        )
        .groupBy(lit("all shards"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            )
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", lit(2 * one_in)))
        )
    )
    return (
        texts.join(broadcast(candidates), "item", "left_semi")
        .groupBy("query_text")
        .agg(count("*").alias("estimated_runs"))
        .withColumn("total_rows", texts.agg(count("*")).scalar())
        .filter(col("estimated_runs") * one_in >= col("total_rows"))
    )


def _aggregate_daily(history: DataFrame, *sketch_aggs: Column) -> DataFrame:
    return (
        history.filter(all_not_null("query_start_time"))
        .groupBy("warehouse_id", floor_to("query_start_time", DAY).alias("day_start"))
        .agg(count("*").alias("queries"), *sketch_aggs)
    )
