"""Tests for how many times a load scans the published log and its batch. All records are synthetic."""

import pytest

from querytrail import HistoryTable, PublishedLog
from querytrail.scratch import materialize
from querytrail.sources.request import FetchRequest
from tests.builders import at, history, make_published_record, records, stored, values
from tests.counters import rows_read

START, NOW = at("04-02"), at("04-04")


@pytest.mark.parametrize(
    ("end", "user_ids", "passes"),
    [(NOW, None, 2), (at("04-03"), None, 3), (NOW, [1], 3)],
)
def test_fetch_scans_log_expected_number_of_times(spark, end, user_ids, passes):
    query_ids = [f"q{i:03}" for i in range(100)]
    log_df = materialize(
        records(
            spark,
            *[
                make_published_record(query_id, "04-03", user_id=1)
                for query_id in query_ids
            ],
        ).coalesce(1)
    )
    with rows_read(spark) as read_counts:
        fetched_rows = values(
            PublishedLog(log_df).fetch(FetchRequest(START, end, NOW, user_ids)),
            "query_id",
        )
    assert fetched_rows == [(query_id,) for query_id in query_ids]
    assert sum(read_counts) == passes * len(query_ids)


@pytest.mark.parametrize("end", [NOW, at("04-03 12:00")])
@pytest.mark.parametrize("first_seen", ["03-20", "04-02"])
def test_non_matching_record_supersedes_earlier_match(spark, end, first_seen):
    log_df = records(
        spark,
        make_published_record("moved out at once", "04-03", seen=first_seen),
        make_published_record("moved out at once", "03-01", seen=first_seen),
        make_published_record("moved out later", "04-03", seen=first_seen),
        make_published_record("moved out later", "04-09", seen="04-04"),
        make_published_record("moved in", "03-01", "QUEUED", seen=first_seen),
        make_published_record(
            "moved in", "04-03", "RUNNING", seen=first_seen, query_text="SELECT 1"
        ),
        make_published_record("lost its start", "04-02"),
        make_published_record("lost its start", None, seen="04-03"),
        make_published_record("no status", "04-02", None),
        make_published_record("no status", "03-01", seen="04-05"),
        make_published_record(None, "04-03"),
    )
    fetched_df = PublishedLog(materialize(log_df.union(log_df))).fetch(
        FetchRequest(START, end, NOW)
    )
    expected = [("moved in", "RUNNING", "SELECT 1"), ("no status", None, None)]
    assert values(fetched_df, "query_id", "status", "query_text") == expected


@pytest.mark.parametrize(
    "rows", [[], [make_published_record("old", "03-01", seen="04-03")]]
)
def test_fetch_is_empty_when_no_records_match(spark, rows):
    assert (
        PublishedLog(materialize(records(spark, *rows)))
        .fetch(FetchRequest(START, NOW, NOW))
        .isEmpty()
    )


def test_batch_periods_and_key_range_are_computed_in_one_scan(spark, target):
    table = HistoryTable.from_rows(
        history(spark, stored("q50", "03-01"), stored(None, "03-02")), target
    )
    rows = [stored(f"q{i}", "04-03") for i in range(98)]
    batch_df = materialize(
        history(spark, *rows, stored("no start", None), stored(None, "04-03"))
    )
    with rows_read(spark) as read_counts:
        assert table.periods_touched(batch_df, ["query_id"]) == {
            at("03-01"),
            at("03-02"),
            at("04-03"),
            None,
        }
    assert sum(read_counts) == 2 * 100 + 2
    assert table.periods_touched(batch_df.limit(0), ["query_id"]) == set()
