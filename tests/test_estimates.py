"""Tests that compare sketches with exact results and evaluate models on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, unix_seconds

from querytrail.clock import DAY, HOUR
from querytrail.models import outcomes
from querytrail.models.load_forecast import forecast_load
from querytrail.models.user_clusters import SHARE_COLUMNS, cluster_users
from querytrail.plans import estimates
from querytrail.reports import sketches
from querytrail.sources.snapshot import Snapshot
from tests.builders import at, make_df, history, stored, values
from tests.comparing import connect


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request, snapshots):
    return str(snapshots[request.param])


@pytest.fixture
def many_queries(spark):
    """Return a week of queries whose cardinality far exceeds every sketch's capacity. A third share the same text."""
    query_text = expr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 999 = 1 THEN 'just enough' ELSE string(id) END"
    )
    return spark.range(300_000, numPartitions=6).select(
        lit("w").alias("warehouse_id"),
        lit("FINISHED").alias("status"),
        timestamp_seconds(unix_seconds(lit(at("03-03"))) + col("id") * 2).alias(
            "query_start_time"
        ),
        (col("id") * 7919 % 300_000).alias("duration"),
        (col("id") % 100_000).alias("user_id"),
        query_text.alias("query_text"),
    )


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def test_weekly_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact = connect(data_dir).sql(
        "SELECT warehouse_id, date_trunc('week', query_start_time)::DATE, list(duration ORDER BY duration) "
        "FROM query_history WHERE status = 'FINISHED' AND duration >= 0 AND query_start_time IS NOT NULL GROUP BY ALL"
    )
    groups = {
        (warehouse, week): durations for warehouse, week, durations in exact.fetchall()
    }
    for warehouse, week, count, *percentiles in values(
        estimates.approx_latency_percentiles(spark, data_dir)
    ):
        durations = groups.pop((warehouse, week))
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count))
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect(data_dir).sql(
        "SELECT warehouse_id, count(*), count(DISTINCT user_id), count(DISTINCT query_text) FROM query_history "
        "WHERE warehouse_id IS NOT NULL AND query_start_time IS NOT NULL "
        "GROUP BY ROLLUP (warehouse_id) ORDER BY 1 NULLS FIRST"
    )
    assert values(estimates.approx_distinct_usage(spark, data_dir)) == [
        (
            warehouse,
            query_count,
            pytest.approx(user_count, rel=0.05),
            pytest.approx(text_count, rel=0.05),
        )
        for warehouse, query_count, user_count, text_count in exact.fetchall()
    ]


def test_heavy_hitters_match_exact_results(spark, data_dir):
    exact = connect(data_dir).sql(
        "SELECT query_text, count(*) AS runs, (sum(count(*)) OVER ())::BIGINT AS total FROM query_history "
        "WHERE query_text IS NOT NULL GROUP BY query_text QUALIFY runs * 1000 >= total"
    )
    assert values(estimates.approx_heavy_statements(spark, data_dir)) == sorted(
        exact.fetchall()
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(many_queries):
    percentiles_df = sketches.weekly_percentiles(
        sketches.duration_sketches(many_queries)
    )
    assert values(percentiles_df, "p50_ms", "p90_ms", "p99_ms") == [
        pytest.approx((150_000, 270_000, 297_000), abs=3000)
    ]
    distinct_df = sketches.distinct_usage(sketches.distinct_sketches(many_queries))
    assert (
        values(distinct_df, "users", "texts")
        == [pytest.approx((100_000, 199_701), rel=0.05)] * 2
    )
    assert values(sketches.heavy_statements(many_queries)) == [
        ("", 100_000, 300_000),
        ("just enough", 301, 300_000),
    ]


def test_sketch_update_overwrites_only_days_in_batch(spark, target):
    def make_queries(*start_times):
        return history(
            spark,
            *[
                stored("q", start, warehouse_id="w", query_text="")
                for start in start_times
            ],
        )

    daily_sketches = sketches.DailySketches(spark, target, sketches.distinct_sketches)
    daily_sketches.update(make_queries("04-01", "04-02"))
    daily_sketches.update(make_queries("04-02", "04-02"))
    assert values(sketches.distinct_usage(daily_sketches.read())) == [
        (None, 3, 0, 1),
        ("w", 3, 0, 1),
    ]


def test_duration_model_beats_mean_baseline_on_holdout(spark, snapshots):
    scored_df = estimates.duration_prediction(spark, str(snapshots["given"]))
    actual, predicted = np.log1p(
        values(scored_df.dropna(), "actual_ms", "predicted_ms")
    ).T
    assert len(actual) >= 100
    assert rmse(actual, predicted) <= 0.9 * rmse(actual, actual.mean())


def test_failure_model_meets_minimum_auc_on_holdout(spark, snapshots):
    scored_rows = values(
        estimates.failure_risk(spark, str(snapshots["given"])), "failed", "risk"
    )
    failed_risks, finished_risks = (
        [risk for outcome, risk in scored_rows if outcome is label]
        for label in (True, False)
    )
    assert (
        np.mean((np.sign(np.subtract.outer(failed_risks, finished_risks)) + 1) / 2)
        >= 0.65
    )


@pytest.mark.parametrize("snapshot", ["odd", "empty"])
def test_models_score_unseen_and_null_values_without_target_leakage(
    spark, snapshots, snapshot
):
    data = Snapshot(spark, str(snapshots[snapshot]))
    features = outcomes.QueryFeatures(data.users, data.warehouses)
    unseen = {
        "user_id": 999,
        "warehouse_id": "new",
        "statement_type": "CALL",
        "query_text": "CALL x()",
    }
    queries_df = history(
        spark,
        stored("all null", None, None),
        stored("failed", "04-03", "FAILED", duration=1, error_message="no", **unseen),
        stored(
            "finished", "04-03", duration=10**7, metrics={"read_bytes": "9"}, **unseen
        ),
    )
    durations_df = outcomes.predict_durations(
        outcomes.fit_durations(data.history, features), queries_df
    )
    risks_df = outcomes.predict_failures(
        outcomes.fit_failures(data.history, features), queries_df
    )
    for scored_df, upper_bound in [(durations_df, math.inf), (risks_df, 1)]:
        null_score, failed_score, finished_score = (
            estimate for _, _, estimate in values(scored_df)
        )
        assert (
            0 <= null_score < upper_bound
            and 0 <= failed_score == finished_score < upper_bound
        )


def test_clusters_explain_at_least_half_of_variance(spark, snapshots):
    users = np.array(
        values(
            estimates.user_workload_clusters(spark, str(snapshots["given"])),
            "cluster_id",
            *SHARE_COLUMNS,
        )
    )
    clusters = [users[users[:, 0] == cluster_id, 1:] for cluster_id in range(4)]
    assert sum(map(len, clusters)) == len(users)
    assert (
        sum(len(c) * c.var(axis=0).sum() for c in clusters)
        <= len(users) * users[:, 1:].var(axis=0).sum() / 2
    )


def test_clustering_computes_shares_over_all_rows_and_allows_fewer_profiles_than_clusters(
    spark,
):
    def make_queries(user_id):
        return [
            stored(
                "q",
                "04-01 05:59",
                user_id=user_id,
                statement_type="SELECT",
                duration=60_000,
            ),
            stored(
                "q",
                "04-01 06:00",
                user_id=user_id,
                statement_type="select",
                duration=59_999,
            ),
            stored("q", "04-01 17:59", user_id=user_id, statement_type="COPY"),
            stored("q", "04-01 18:00", user_id=user_id, statement_type="MERGE"),
            stored("q", "04-01 12:00", user_id=user_id),
            stored("q", None, user_id=user_id),
        ]

    clustered_df = cluster_users(
        history(
            spark,
            *make_queries(1),
            *make_queries(2),
            *make_queries(3)[1:],
            *make_queries(None),
        )
    )
    assert values(clustered_df) == [
        (1, 0.2, 0.4, 0.4, 0.2, 0),
        (2, 0.2, 0.4, 0.4, 0.2, 0),
    ]
    two_profiles_df = cluster_users(
        history(
            spark,
            *make_queries(1),
            *make_queries(2),
            *make_queries(3),
            make_queries(3)[0],
        )
    )
    assert sorted(
        count for _, count in values(two_profiles_df.groupBy("cluster_id").count())
    ) == [1, 2]
    assert values(cluster_users(history(spark))) == []


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark):
    hours = [at("03-01") + i * HOUR for i in range(30 * 24)]
    rates = [40 if hour.weekday() < 5 and 8 <= hour.hour < 18 else 2 for hour in hours]
    counts = dict(zip(hours, np.random.default_rng(0).poisson(rates).tolist()))
    rows = [("w", hour) for hour, count in counts.items() for _ in range(count)]
    rows += [("later", at("03-25")), ("gone", hours[0]), ("w", None)]
    queries_df = make_df(spark, "warehouse_id string, query_start_time timestamp", rows)
    warehouses_df = make_df(
        spark,
        "warehouse_id string, environment string",
        [("w", "prod"), ("later", "dev")],
    )
    origin = at("03-01") + 23 * DAY

    environments, forecast_hours, actual, forecast = zip(
        *values(forecast_load(queries_df, warehouses_df, hours[0], origin))
    )
    assert set(environments) == {"prod"} and list(forecast_hours) == hours[-168:]
    assert list(actual) == [counts[hour] for hour in forecast_hours]
    assert rmse(actual, forecast) <= 0.3 * rmse(actual, np.mean(actual))
    train_df = queries_df.filter(col("query_start_time") < origin)
    assert [
        row[3]
        for row in values(forecast_load(train_df, warehouses_df, hours[0], origin))
    ] == list(forecast)
