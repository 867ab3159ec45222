"""Tests for streaming jobs with late, duplicate and replayed input."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from querytrail.clock import HOUR
from querytrail.sources.published import PUBLISHED_SCHEMA
from querytrail.streaming.loads import RecordStreamLoad
from querytrail.streaming.monitors import (
    FailureAlerts,
    HourlyThroughput,
    OpenQueries,
    QueueToEnd,
)
from tests.builders import at, ms, make_published_record, records, values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends records to the source and restarts the job from its checkpoint on each call."""
    delivered_rows = []

    def append_and_run(job, *rows):
        records_df = records(spark, *rows).withColumn(
            "record_id", col("record_id") + len(delivered_rows)
        )
        delivered_rows.extend(rows)
        records_df.coalesce(1).write.parquet(str(tmp_path / "inbox"), mode="append")
        stream_df = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )
        job.start(
            stream_df, str(tmp_path / "progress"), availableNow=True
        ).awaitTermination()
        return job.result()

    return append_and_run


def make_completion_record(query_id, status, end="04-01 10:05"):
    return make_published_record(
        query_id, "04-01", status, query_end_time_ms=ms(end), warehouse_id="w"
    )


def crash_after_writing(job, deliver, *rows):
    """Deliver rows and fail the job after it writes them but before Spark commits the batch to the checkpoint."""
    original_apply_batch = job.apply_batch

    def apply_then_fail(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise InterruptedError

    job.apply_batch = apply_then_fail
    with pytest.raises(StreamingQueryException):
        deliver(job, *rows)


def test_batch_replay_does_not_duplicate_loaded_or_quarantined_rows(table, deliver):
    batch = [
        make_published_record("a", "04-02", seen="04-03"),
        make_published_record(None, "04-01"),
        make_published_record("b", None, seen="04-01"),
    ]
    crash_after_writing(RecordStreamLoad(table), deliver, *batch)
    job = RecordStreamLoad(table)
    stale_record = make_published_record("a", "04-01", "RUNNING")
    assert values(deliver(job, stale_record), "query_id", "status") == [
        ("a", "FINISHED")
    ]
    assert values(job.quarantine.read(), "reason") == [("no_query_id",), ("no_start",)]


def test_replayed_batch_and_duplicate_record_are_counted_once(spark, target, deliver):
    crash_after_writing(
        HourlyThroughput(spark, target),
        deliver,
        make_completion_record("a", "FINISHED"),
    )
    counts_df = deliver(
        HourlyThroughput(spark, target),
        make_completion_record("a", "FINISHED"),
        make_completion_record("b", "FAILED"),
    )
    assert values(counts_df) == [("w", at("04-01 10:00"), 1, 1, 0)]


def test_completions_beyond_max_lateness_are_dropped(spark, target, deliver):
    job = HourlyThroughput(spark, target, max_lateness=HOUR)
    deliver(job, make_completion_record("a", "FINISHED", end="04-03"))
    assert values(
        deliver(job, make_completion_record("late", "FINISHED")), "hour_start"
    ) == [(at("04-03"),)]


def test_alert_is_retracted_when_late_records_lower_failure_rate(
    spark, target, deliver
):
    job = FailureAlerts(spark, target)
    assert (
        deliver(
            job,
            make_completion_record("a", "FAILED"),
            make_completion_record("b", "FAILED"),
        ).count()
        == 4
    )
    assert (
        deliver(
            job,
            *[make_completion_record(f"ok{number}", "FINISHED") for number in range(7)],
        ).count()
        == 0
    )


def test_query_closes_reopens_and_becomes_stale(spark, target, deliver):
    job = OpenQueries(spark, target)
    assert (
        values(
            deliver(
                job,
                make_published_record("a", "04-01", "QUEUED"),
                make_published_record("a", "04-01", seen="04-01 01:00"),
            )
        )
        == []
    )
    result_df = deliver(
        job,
        make_published_record("a", "04-01", "RUNNING", seen="04-01 02:00"),
        make_published_record(None, "04-04 02:00:01"),
    )
    assert values(result_df) == [
        ("a", "RUNNING", None, at("04-01"), at("04-01 02:00"), True, True)
    ]


def test_queued_and_completion_records_join_across_midnight_in_any_arrival_order(
    spark, target, deliver
):
    job = QueueToEnd(spark, target)
    deliver(
        job,
        make_published_record("a", "04-01 23:55", "QUEUED"),
        make_published_record("b", "04-02 00:05", "FAILED"),
    )
    result_df = deliver(
        job,
        make_published_record("a", "04-02 00:05"),
        make_published_record("b", "04-01 23:55", "QUEUED"),
    )
    assert values(result_df, "query_id", "end_status") == [
        ("a", "FINISHED"),
        ("b", "FAILED"),
    ]
    result_df = deliver(
        job,
        make_published_record("a", "03-31 12:00", "QUEUED"),
        make_published_record("b", "04-02", "CANCELED"),
    )
    assert values(result_df, "query_id", "end_status") == [
        ("a", None),
        ("a", "FINISHED"),
        ("b", "CANCELED"),
    ]
