"""Tests for how the published log is partitioned to find each query's latest record. All records are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from querytrail import HistoryLoader, LoadSettings, PublishedLog
from querytrail.scratch import materialize
from querytrail.sources import published as published_log
from tests.builders import at, make_published_record, records, values


@pytest.mark.parametrize("count", [100, 300])
def test_larger_row_group_increases_task_count_not_task_size(
    spark, target, monkeypatch, count
):
    rows_per_task = Counter()
    original_greatest_per_query = published_log.greatest_per_query

    def spy_greatest_per_query(candidates_df, order):
        rows_per_task.update(
            values(candidates_df.filter("matches"), spark_partition_id())
        )
        return original_greatest_per_query(candidates_df, order)

    query_ids = [f"q{i:03}" for i in range(count)]
    states = [
        make_published_record(query_id, "04-01", status)
        for status in ("RUNNING", "FINISHED")
        for query_id in query_ids
    ]
    corrected = [
        make_published_record("moved", "04-01"),
        make_published_record("moved", "03-01", seen="04-02"),
    ]
    log_df = materialize(
        records(
            spark,
            *states[:5],
            *states,
            *corrected,
            make_published_record(None, "04-01"),
        ).coalesce(1)
    )
    monkeypatch.setattr(published_log, "greatest_per_query", spy_greatest_per_query)
    monkeypatch.setattr(published_log, "MAX_TASK_RECORDS", 100, raising=False)
    loader = HistoryLoader(
        spark, PublishedLog(log_df), LoadSettings(target), lambda: at("04-03")
    )
    original_conf = spark.conf.getAll
    loader.run()
    assert values(loader.table.read(), "query_id", "status") == [
        (query_id, "FINISHED") for query_id in query_ids
    ]
    assert (
        sum(rows_per_task.values()) == 2 * count + 7
        and max(rows_per_task.values()) <= 130
    )
    assert spark.conf.getAll == original_conf
