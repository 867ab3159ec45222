"""Tests for merges into a table partitioned by hour. All rows are synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, timestamp_seconds, unix_seconds

from querytrail.clock import HOUR
from querytrail.operators.merge import merge_history
from querytrail.tables import HistoryTable, history_table
from tests.builders import at, make_df, values
from tests.counters import rows_read

ROWS_SCHEMA = "query_id string, query_start_time timestamp, status string"


def test_upsert_runs_merge_once_and_writes_one_sorted_file_per_partition(spark, target):
    rows = [
        (f"q{i}", at(f"04-01 0{i % 2}:{i % 60:02}"), "RUNNING") for i in range(2000)
    ]
    table = HistoryTable.from_rows(make_df(spark, ROWS_SCHEMA, rows), target, HOUR)
    batch_df = make_df(spark, ROWS_SCHEMA, [("q7", at("04-01 00:07"), "FINISHED")])
    with rows_read(spark) as read_counts:
        table.upsert(batch_df, at("04-01"), screened=True)
    assert sum(read_counts) // 2000 == 2
    assert values(table.read().groupBy("status").count()) == [
        ("FINISHED", 1),
        ("RUNNING", 1999),
    ]
    start_times_per_file = [
        pq.read_table(path)["query_start_time"].to_pylist()
        for path in table.read().inputFiles()
    ]
    assert len(start_times_per_file) == 2 and all(
        times == sorted(times) for times in start_times_per_file
    )
    assert table.compact() == set()


def test_upsert_matches_merge_history_for_nulls_and_duplicate_ids(spark, target):
    existing_rows = [
        ("a", "04-02"),
        ("a", "04-02"),
        ("a", "04-02 05:00"),
        ("a", "04-01"),
        ("b", None),
        (None, "04-02"),
    ]
    existing_df = make_df(
        spark,
        ROWS_SCHEMA,
        [(query_id, at(start), "RUNNING") for query_id, start in existing_rows],
    )
    table = HistoryTable.from_rows(
        existing_df.withColumn("tag", lit("kept")), target, HOUR
    )
    changes = [
        ("a", "04-03"),
        ("b", "04-02"),
        ("", "04-02"),
        ("c", None),
        (None, "04-02"),
    ]
    batch_df = make_df(
        spark, ROWS_SCHEMA, [(query_id, at(start), None) for query_id, start in changes]
    )
    expected = values(
        merge_history(table.read(), batch_df, at("04-02")), *batch_df.columns, "tag"
    )
    table.upsert(batch_df, at("04-02"), screened=True)
    table.upsert(batch_df.limit(0), at("04-02"), screened=True)
    assert values(table.read(), *batch_df.columns, "tag") == expected
    assert table.periods() == {at("04-01"), at("04-02"), at("04-03"), None}


def test_compaction_merges_partition_split_by_aqe(spark, target, setting):
    start_time = timestamp_seconds(
        unix_seconds(lit(at("04-01"))) + col("id") % 3600
    ).alias("query_start_time")
    df = spark.range(6000, numPartitions=4).select(
        md5(col("id").cast("string")).alias("query_id"), start_time
    )
    table = HistoryTable.from_rows(df, target, HOUR, shuffle=False)
    setting("spark.sql.adaptive.shuffle.targetPostShuffleInputSize", "32k")
    table.upsert(
        make_df(spark, ROWS_SCHEMA, [("new", at("04-01"), "QUEUED")]),
        at("04-01"),
        screened=True,
    )
    assert len(table.read().inputFiles()) > 1
    assert table.compact() == {at("04-01")}
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 6001


@pytest.fixture
def one_hour(spark, target, setting, tmp_path):
    """Disable AQE partition coalescing and return a table with one hourly partition, at a path that needs escaping."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(
        spark,
        ROWS_SCHEMA,
        [(f"q{i}", at(f"04-01 00:{i % 60:02}"), "RUNNING") for i in range(600)],
    )
    return HistoryTable.from_rows(
        df, replace(target, location=str(tmp_path / "a b")), HOUR
    )


def test_batch_upsert_splits_large_partition_into_ranges(spark, one_hour, monkeypatch):
    monkeypatch.setattr(history_table, "_CROWDED_FROM_BYTES", 10_000, raising=False)
    one_hour.upsert(
        make_df(spark, ROWS_SCHEMA, [("new", at("04-01"), "QUEUED")]),
        at("04-01"),
        screened=True,
    )
    assert (
        len(one_hour.read().inputFiles()) == 8
        and one_hour.compact(file_rows=80) == set()
    )


def test_streaming_upsert_splits_large_partition_into_ranges(
    spark, one_hour, monkeypatch
):
    monkeypatch.setattr(history_table, "_CROWDED_FROM_ROWS", 600, raising=False)
    one_hour.upsert_anywhere(
        make_df(spark, ROWS_SCHEMA, [("new", at("04-01"), "QUEUED")])
    )
    assert (
        len(one_hour.read().inputFiles()) == 8
        and one_hour.compact(file_rows=80) == set()
    )
