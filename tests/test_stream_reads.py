"""Tests for how many times a streaming load scans its micro-batch and the target table. All rows are synthetic."""

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from querytrail.clock import DAY, HOUR
from querytrail.operators.merge import merge_anywhere
from querytrail.sources.published import PUBLISHED_SCHEMA
from querytrail.streaming.loads import RecordStreamLoad
from querytrail.tables import HistoryTable, history_table
from tests.builders import at, make_df, make_published_record, records, values
from tests.counters import rows_read

ROWS_SCHEMA = "query_id string, query_start_time timestamp, status string, version long"


@pytest.mark.parametrize(
    ("width", "start"), [(HOUR, "04-01"), (DAY, "04-01"), (HOUR, None)]
)
def test_late_row_upsert_scans_its_partition_three_times(spark, target, width, start):
    df = make_df(
        spark,
        ROWS_SCHEMA,
        [(f"q{number}", at(start), "RUNNING", 1) for number in range(2000)],
    )
    table = HistoryTable.from_rows(df, target, width)
    with rows_read(spark) as read_counts:
        table.upsert_anywhere(
            make_df(spark, ROWS_SCHEMA, [("q7", at(start), "FINISHED", 2)]), ["version"]
        )
    assert sum(read_counts) // 2000 == 3
    assert values(table.read().groupBy("status").count()) == [
        ("FINISHED", 1),
        ("RUNNING", 1999),
    ]


@pytest.mark.parametrize(("query_id", "passes"), [("q7", 3), ("new", 2), (None, 2)])
def test_hourly_upsert_skips_sampling_and_adds_scan_only_on_id_match(
    spark, target, query_id, passes
):
    rows = [(f"q{number}", at("04-01"), "RUNNING", 1) for number in [*range(898), 7]]
    table = HistoryTable.from_rows(
        make_df(spark, ROWS_SCHEMA, [*rows, (None, at("04-01"), None, 1)]), target, HOUR
    )
    batch_df = make_df(spark, ROWS_SCHEMA, [(query_id, at("04-01"), "FINISHED", 2)])
    expected = values(
        merge_anywhere(table.read(), batch_df, ["version"]), *batch_df.columns
    )
    with rows_read(spark) as read_counts:
        table.upsert_anywhere(batch_df, ["version"])
    assert sum(read_counts) // 900 == passes
    assert values(table.read(), *batch_df.columns) == expected


def test_invalid_records_and_out_of_range_timestamps_are_detected_in_one_pass(
    spark, table, tmp_path, caplog
):
    out_of_range = {"query_end_time_ms": 2**63 - 1}
    rejected_rows = [
        make_published_record(None, "04-01", **out_of_range),
        make_published_record("a", None, seen="04-01"),
    ]
    accepted_rows = [
        make_published_record("b", "04-01", **out_of_range),
        *[make_published_record(f"q{number}", "04-01") for number in range(97)],
    ]
    records(spark, *rejected_rows, *accepted_rows).write.parquet(
        str(tmp_path / "inbox")
    )
    job = RecordStreamLoad(table)
    stream_df = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(
        str(tmp_path / "inbox")
    )
    with rows_read(spark) as read_counts:
        job.start(
            stream_df, str(tmp_path / "progress"), availableNow=True
        ).awaitTermination()
    assert sum(read_counts) // 100 == 2
    assert (
        "2 records have a query_end_time_ms that no timestamp can hold" in caplog.text
    )
    assert values(job.quarantine.read(), "query_id", "reason") == [
        (None, "no_query_id"),
        ("a", "no_start"),
    ]
    assert job.result().count() == len(accepted_rows)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_upsert_follows_merge_semantics_for_nulls_and_duplicate_ids(
    spark, target, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            history_table,
            "_id_hash",
            lambda: xxhash64(length("query_id")),
            raising=False,
        )
    starts = [
        ("a", "04-01"),
        ("a", "04-01"),
        ("a", "04-02"),
        ("b", None),
        ("c", "04-01"),
        (None, "04-01"),
    ]
    existing_df = make_df(
        spark,
        ROWS_SCHEMA,
        [(query_id, at(start), "RUNNING", 5) for query_id, start in starts],
    )
    table = HistoryTable.from_rows(
        existing_df.withColumn("tag", lit("kept")), target, HOUR
    )
    changes = [
        ("a", "04-03", 6),
        ("b", "04-01", 4),
        ("d", None, 1),
        (None, "04-01", 9),
        (None, "04-01", 9),
    ]
    batch_df = make_df(
        spark,
        ROWS_SCHEMA,
        [(query_id, at(start), None, version) for query_id, start, version in changes],
    )
    batch_df = batch_df.withColumn("cost.eur", lit(2.5))
    columns = [*existing_df.columns, "tag", "`cost.eur`"]
    expected = values(merge_anywhere(table.read(), batch_df, ["version"]), *columns)
    table.upsert_anywhere(batch_df, ["version"])
    table.upsert_anywhere(batch_df.limit(0), ["version"])
    assert values(table.read(), *columns) == expected
