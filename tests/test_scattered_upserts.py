"""Tests for upserts where a few late-arriving rows touch many large partitions. All data is synthetic."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    timestamp_seconds,
    unix_seconds,
)

from querytrail.clock import HOUR
from querytrail.operators.merge import merge_anywhere
from querytrail.tables import HistoryTable, history_table
from tests.builders import at, make_df, values

BATCH_SCHEMA = (
    "query_id string, query_start_time timestamp, status string, version long"
)
ROWS_PER_HOUR = 1800


@pytest.fixture
def busy(spark, target):
    """Create a table with three full hourly partitions, a duplicate of ID 7, and one row on the next day."""
    start_time = timestamp_seconds(
        unix_seconds(lit(at("04-01"))) + col("id") * (3600 // ROWS_PER_HOUR)
    )
    base_df = spark.range(3 * ROWS_PER_HOUR).select(
        col("id").cast("string"), start_time, lit("RUNNING"), lit(5)
    )
    edge_cases = [
        ("7", at("04-01 01:30"), "QUEUED", 4),
        (None, at("04-01"), "QUEUED", 4),
        ("alone", at("04-02"), "QUEUED", 4),
    ]
    return HistoryTable.from_rows(
        make_df(spark, BATCH_SCHEMA, edge_cases)
        .union(base_df)
        .withColumn("tag", lit("kept")),
        target,
        HOUR,
    )


@contextmanager
def shuffled_bytes(spark):
    """Yield a list and, on exit, append the number of shuffle bytes written inside the block."""

    def get_total_shuffle_write() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_total_shuffle_write()
    result = []
    yield result
    result.append(get_total_shuffle_write() - initial_bytes)


def test_upserting_late_rows_does_not_shuffle_stored_query_text(spark, busy):
    query_text = concat(
        *[sha2(concat_ws("-", "query_id", lit(salt)), 512) for salt in range(8)]
    )
    busy.overwrite_periods(busy.read().withColumn("query_text", query_text))
    late_df = make_df(
        spark,
        BATCH_SCHEMA,
        [(f"late{hour}", at(f"04-01 0{hour}:30"), "FINISHED", 6) for hour in range(3)],
    )
    with shuffled_bytes(spark) as bytes_written:
        busy.upsert_anywhere(late_df, ["version"])
    assert busy.read().count() == 3 * ROWS_PER_HOUR + 6
    assert 0 < bytes_written[0] < 3 * ROWS_PER_HOUR * 100


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_cross_partition_upsert_matches_dataframe_merge(
    spark, busy, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(
        history_table, "MAX_BROADCAST_IDS", broadcast_ids, raising=False
    )
    changes = [
        ("7", at("04-01 02:10"), "FINISHED", 6),
        ("8", at("04-03"), "QUEUED", 1),
        ("2000", at("04-01 01:06:40"), None, 6),
        ("alone", at("04-01 00:20"), "FAILED", 6),
        ("new", at("04-01 05:00"), "QUEUED", 1),
        (None, at("04-01 00:40"), "FAILED", 9),
    ]
    batch_df = make_df(spark, BATCH_SCHEMA, changes)
    columns = [*batch_df.columns, "tag"]
    expected = values(merge_anywhere(busy.read(), batch_df, ["version"]), *columns)
    busy.upsert_anywhere(batch_df, ["version"])
    assert values(busy.read(), *columns) == expected
    assert busy.periods() == {at(f"04-01 0{hour}:00") for hour in (0, 1, 2, 5)}
    busy.compact()
    assert (
        values(busy.read(), *columns) == expected and len(busy.read().inputFiles()) == 4
    )
