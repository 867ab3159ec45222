"""Compare bucketed operators with brute-force results on random data where one hot key holds a third of the rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from querytrail.audits.arrivals import build_status_timeline
from querytrail.clock import HOUR, MINUTE
from querytrail.operators.lookup import join_lookup
from querytrail.operators.ordered import (
    sum_over_ranges,
    with_next_event,
    with_period_start,
    with_running_aggregates,
)
from querytrail.operators.percentiles import exact_percentiles
from querytrail.plans import audits, users
from querytrail.plans.common import load_reference_sql
from tests.builders import at, make_df, in_order, make_published_record, records, values
from tests.comparing import assert_matches_sql


@pytest.fixture
def chance():
    return random.Random(7)


def key(rng):
    return rng.choice(["hot", "hot", "a", "b", "c", "d"])


def random_nullable_key(rng):
    return rng.choice([key(rng), None])


def random_timestamp(rng):
    return at("04-01") + rng.randint(-600, 600) * MINUTE


def test_running_aggregates_carry_across_buckets(spark, chance):
    amounts = {
        (random_nullable_key(chance), chance.randint(-99, 99)): chance.randint(-5, 9)
        for _ in range(300)
    }
    df = make_df(
        spark,
        "key string, place int, amount int",
        [(*key_pos, amount) for key_pos, amount in amounts.items()],
    )
    aggregates = {"sum": (F.sum, col("amount")), "top": (F.max, col("amount"))}
    result = with_running_aggregates(
        df, ["key"], "place", shiftright("place", 3), totals=True, **aggregates
    )

    def expected(row_key, row_pos):
        preceding = [
            amount
            for (k, pos), amount in amounts.items()
            if k == row_key and pos < row_pos
        ]
        total = sum(amount for (k, _), amount in amounts.items() if k == row_key)
        return (
            row_key,
            row_pos,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            total,
        )

    assert values(result, "key", "place", "sum", "top", "sum_total") == in_order(
        itertools.starmap(expected, amounts)
    )


def test_periods_merge_intervals_that_touch_or_span_many_buckets(spark, chance):
    lengths = [0, 1, 5, 10, 10, 20] * 8 + [200]
    spans = [
        (
            key(chance),
            start := random_timestamp(chance),
            start + chance.choice(lengths) * MINUTE,
        )
        for _ in range(400)
    ]

    def find_period_start(row_key, start):
        earlier_starts = [
            begin for k, begin, end in spans if k == row_key and begin < start <= end
        ]
        return (
            find_period_start(row_key, min(earlier_starts)) if earlier_starts else start
        )

    df = make_df(spark, "key string, span_start timestamp, span_end timestamp", spans)
    result = with_period_start(df, ["key"], HOUR)
    assert values(result) == in_order(
        (*span, find_period_start(*span[:2])) for span in spans
    )


@pytest.mark.parametrize("strictly_later", [False, True])
def test_next_event_is_earliest_within_tolerance(spark, chance, strictly_later):
    rows = [(key(chance), random_timestamp(chance)) for _ in range(300)]
    events = [
        (key(chance), random_timestamp(chance), chance.randrange(99))
        for _ in range(600)
    ]
    offsets = [n * MINUTE for n in range(strictly_later, 11)]

    def expected(row_key, row_ts):
        candidates = [
            (ts, label)
            for k, ts, label in events
            if k == row_key and ts - row_ts in offsets
        ]
        return row_key, row_ts, *min(candidates, default=(None, None))

    left_df = make_df(spark, "key string, at timestamp", rows)
    right_df = make_df(spark, "key string, at timestamp, n int", events)
    result = with_next_event(
        left_df, right_df, ["key"], "at", 10 * MINUTE, strictly_later
    )
    assert values(result, "key", "at", "next_event.*") == in_order(
        itertools.starmap(expected, rows)
    )


def test_range_totals_include_start_and_exclude_end(spark, chance):
    ranges = [
        (
            random_nullable_key(chance),
            random_timestamp(chance),
            random_timestamp(chance),
        )
        for _ in range(100)
    ]
    events = [
        (
            random_nullable_key(chance),
            random_timestamp(chance),
            chance.choice([1, 5, None]),
        )
        for _ in range(2000)
    ]
    result = sum_over_ranges(
        make_df(
            spark, "key string, range_start timestamp, range_end timestamp", ranges * 2
        ),
        make_df(spark, "key string, at timestamp, amount int", events),
        ["key"],
        ["amount"],
    )
    assert values(result) == in_order(
        (
            range_key,
            start,
            end,
            sum(
                amount or 0
                for k, ts, amount in events
                if k == range_key and start <= ts < end
            ),
        )
        for range_key, start, end in set(ranges)
    )


def test_exact_percentiles_match_nearest_rank(spark, chance):
    rows = [
        (
            random_nullable_key(chance),
            chance.choice([0, 7, chance.randint(-(10**6), 10**7)]),
        )
        for _ in range(900)
    ]
    rows += [("single", 2**62), ("single", None)]
    groups = {
        k: sorted(
            value for row_key, value in rows if row_key == k and value is not None
        )
        for k, _ in rows
    }
    result = exact_percentiles(
        make_df(spark, "key string, value long", rows),
        ["key"],
        "value",
        "n",
        a=1,
        b=50,
        c=100,
    )
    assert values(result) == in_order(
        (
            k,
            len(group),
            *[group[math.ceil(p * len(group) / 100) - 1] for p in (1, 50, 100)],
        )
        for k, group in groups.items()
    )


@pytest.fixture
def many_ranges(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "40")


@pytest.mark.parametrize("plan", [audits.status_timeline, users.heaviest_users])
def test_plan_matches_sql_when_key_spans_range_partitions(
    spark, snapshots, many_ranges, plan
):
    assert_matches_sql(
        plan(spark, str(snapshots["odd"])),
        load_reference_sql()[plan.__name__],
        snapshots["odd"],
    )


def test_consecutive_equal_statuses_merge_across_range_partitions(spark, many_ranges):
    statuses = [None] * 30 + ["FAILED"] + ["RUNNING"] * 49
    log_df = records(
        spark,
        *[
            make_published_record("a", "04-01", s, seen=at("04-01") + n * MINUTE)
            for n, s in enumerate(statuses)
        ],
    )
    assert values(build_status_timeline(log_df)) == [
        ("a", 1, None, at("04-01"), at("04-01 00:30"), 30, False),
        ("a", 2, "FAILED", at("04-01 00:30"), at("04-01 00:31"), 1, False),
        ("a", 3, "RUNNING", at("04-01 00:31"), None, 49, True),
    ]


def test_lookup_between_aggregations_uses_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "50")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()
    result = (
        join_lookup(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max(col("value") % col("count")))
    )
    result = result.orderBy("key").limit(1)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
