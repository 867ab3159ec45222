"""Recommended Spark session settings. They improve performance but do not affect results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default timestamp encoding has no min/max statistics, so time filters cannot skip row groups.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Streams accept arbitrarily late records, so keep their state on disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    **ROCKSDB_STATE_STORE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A polling job builds the same wide plans for every load, so cache the generated code and skip debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. The master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName("querytrail").config(map=RECOMMENDED_SETTINGS)


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Threads may share a session, so each setting is reference-counted and unset when the last block using it exits.
    """
    with _defaults_lock:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                _default_ref_counts.setdefault((spark, name), 0)
        acquired_keys = [
            (spark, name) for name in settings if (spark, name) in _default_ref_counts
        ]
        _default_ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            _default_ref_counts.subtract(acquired_keys)
            for _, name in (
                key for key in acquired_keys if not _default_ref_counts[key]
            ):
                del _default_ref_counts[spark, name]
                spark.conf.unset(name)
