"""Predict query duration and failure from the features available at submission time.

Both are linear models over hashed features. Hashing needs no vocabulary, so model size is independent of the number
of users and tables, and a null or unseen value contributes no learned signal.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    weekday,
    when,
    xxhash64,
)

from querytrail.functions.fields import has_status, all_not_null, valid_duration
from querytrail.functions.sql_text import masked_shape, table_names
from querytrail.functions.times import utc_day, utc_hour
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import staged

NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 20
MAX_PREDICTION_MS = 1e13

_CLAUSE_WORDS = r"(?i)\s(distinct|group|limit|order|over|union|where)\s"


@dataclass(frozen=True)
class QueryFeatures:
    """Extracts features from a query's text, type, start time, channel, user and warehouse. Uses no outcome data."""

    users: DataFrame
    warehouses: DataFrame

    def add_to(self, queries: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Query text is reduced to terms before any join to avoid shuffling it."""
        text = coalesce("query_text", lit(""))
        tables = col("_tables")
        clauses = transform(
            regexp_extract_all(text, lit(_CLAUSE_WORDS)), lambda word: lower(word)
        )
        query_terms = _terms(
            "statement_type",
            "user_id",
            "warehouse_id",
            table_count=size(tables),
            text_size=floor(log2(octet_length("query_text") + 1)),
            shape=xxhash64(masked_shape(text)),
            hour=utc_hour("query_start_time"),
            weekend=weekday(utc_day("query_start_time")) >= 5,
            channel=col("channel_used")["name"],
            version=col("channel_used")["version"],
        )
        enriched = queries.withColumn("_tables", table_names(text))
        enriched = enriched.withColumn("_terms", concat(query_terms, tables, clauses))
        enriched = join_lookup(enriched, self.users.drop("user_name"), ["user_id"])
        enriched = join_lookup(enriched, self.warehouses, ["warehouse_id"])
        terms = concat(
            "_terms", _terms("team", "is_service", "environment", "cluster_size")
        )
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        )
        return hashing_tf.transform(
            enriched.select(*queries.columns, terms.alias("_terms"))
        ).drop("_terms")


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted model. With fewer than two distinct training labels, ``fitted`` is None and it predicts ``mean``."""

    features: QueryFeatures
    fitted: Transformer | None
    mean: float
    estimate: Column

    def score(self, queries: DataFrame) -> DataFrame:
        """Return ``queries`` with the model's prediction in an ``estimate`` column."""
        if self.fitted is None:
            return queries.withColumn("estimate", lit(self.mean))
        scored = self.fitted.transform(self.features.add_to(queries))
        return scored.select(*queries.columns, self.estimate.alias("estimate"))


def fit_durations(
    history: DataFrame, features: QueryFeatures, max_iterations: int = MAX_ITERATIONS
) -> OutcomeModel:
    """Fit a ridge regression of ln(1 + duration) on finished queries, in at most ``max_iterations`` L-BFGS steps."""

    def build_estimator(num_rows: int) -> Estimator:
        return LinearRegression(
            regParam=60 / num_rows,
            standardization=False,
            solver="l-bfgs",
            maxIter=max_iterations,
        )

    return _fit(
        history.withColumn("label", log1p(_finished_duration())),
        features,
        build_estimator,
        col("prediction"),
    )


def predict_durations(
    model: OutcomeModel, queries: DataFrame, max_ms: float = MAX_PREDICTION_MS
) -> DataFrame:
    """Return each query's ``predicted_ms``, along with its ``actual_ms`` if it has finished.

    Feature effects are multiplicative, so ``max_ms`` caps the prediction to keep it finite for queries with many terms.
    """
    predicted = least(expm1(greatest("estimate", lit(0.0))), lit(float(max_ms))).alias(
        "predicted_ms"
    )
    return model.score(queries).select(
        "query_id", _finished_duration().alias("actual_ms"), predicted
    )


def fit_failures(
    history: DataFrame, features: QueryFeatures, max_iterations: int = MAX_ITERATIONS
) -> OutcomeModel:
    """Fit a logistic regression of failed versus finished queries, in at most ``max_iterations`` L-BFGS steps."""

    def build_estimator(num_rows: int) -> Estimator:
        return LogisticRegression(
            regParam=10 / num_rows, standardization=False, maxIter=max_iterations
        )

    risk = vector_to_array(col("probability"))[1]
    return _fit(
        history.withColumn("label", _failure_label().cast("double")),
        features,
        build_estimator,
        risk,
    )


def predict_failures(model: OutcomeModel, queries: DataFrame) -> DataFrame:
    """Return each query's failure probability as ``risk``, along with its ``failed`` label if known."""
    return model.score(queries).select(
        "query_id", _failure_label().alias("failed"), col("estimate").alias("risk")
    )


def _terms(*columns: str, **exprs: Column) -> Column:
    """Build an array of ``name=value`` strings, omitting null values."""
    exprs_by_name = {name: col(name) for name in columns} | exprs
    terms = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in exprs_by_name.items()
    ]
    return array_compact(array(terms))


def _finished_duration() -> Column:
    return when(has_status("FINISHED"), valid_duration())


def _failure_label() -> Column:
    return when(has_status("FAILED", "FINISHED"), has_status("FAILED"))


def _fit(
    history: DataFrame,
    features: QueryFeatures,
    build_estimator: Callable[[int], Estimator],
    estimate: Column,
) -> OutcomeModel:
    """Fit a model. ``build_estimator`` scales regularization down with row count, like a fixed prior on the weights."""
    with staged(
        features.add_to(history.filter(all_not_null("label"))).select(
            "features", "label"
        )
    ) as train_df:
        num_rows, mean, labels_vary = train_df.agg(
            count("*"), avg("label"), F.min("label") < F.max("label")
        ).collect()[0]
        return OutcomeModel(
            features,
            build_estimator(num_rows).fit(train_df) if labels_vary else None,
            mean or 0.0,
            estimate,
        )
