"""Cluster users by workload profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from querytrail.functions.fields import all_not_null
from querytrail.functions.times import utc_hour
from querytrail.scratch import materialize

SHARE_COLUMNS = ("read_share", "write_share", "night_share", "long_share")
DATA_WRITING_TYPES = (
    "COPY",
    "CREATE",
    "DELETE",
    "INSERT",
    "MERGE",
    "REPLACE",
    "UPDATE",
)
DAYTIME_HOURS = (6, 17)
LONG_QUERY_MS = 60_000


def build_workload_profiles(history: DataFrame, min_queries: int = 5) -> DataFrame:
    """Compute the share of read, write, nighttime and long-running queries per user with at least ``min_queries``."""
    conditions = (
        col("statement_type") == "SELECT",
        col("statement_type").isin(*DATA_WRITING_TYPES),
        ~utc_hour("query_start_time").between(*DAYTIME_HOURS),
        col("duration") >= LONG_QUERY_MS,
    )
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    return (
        history.filter(all_not_null("user_id", "query_start_time"))
        .groupBy("user_id")
        .agg(*shares, count("*").alias("queries"))
        .filter(col("queries") >= min_queries)
        .drop("queries")
    )


def cluster_users(
    history: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return the workload profiles with their k-means ``cluster_id``. Identical profiles share a cluster.

    K-means can converge to a poor local optimum, so the lowest-cost model from ``num_runs`` seeded runs is used.
    """
    profiles = materialize(build_workload_profiles(history))
    num_clusters = min(num_clusters, profiles.select(*SHARE_COLUMNS).distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    points = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    models = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(points)
        for seed in range(num_runs)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
