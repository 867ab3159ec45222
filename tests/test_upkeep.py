"""Tests for the side effects of maintenance jobs on stored tables."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from querytrail import HistoryTable, PublishedLog
from querytrail.clock import DAY, HOUR
from querytrail.upkeep.duplicates import REMOVED_ROWS, repair_duplicates
from querytrail.upkeep.erasure import erase_departed
from querytrail.upkeep.retention import archive_before, get_archive_table
from querytrail.upkeep.rollup import DailyRollup, summarize
from querytrail.upkeep.stuck import refresh_stuck
from tests.builders import (
    at,
    make_df,
    history,
    make_published_record,
    records,
    stored,
    values,
)


def test_refresh_overwrites_only_stuck_rows_even_when_their_partition_changes(
    spark, target
):
    rows = [
        stored("a", "03-20", "RUNNING", load_tag="night"),
        stored("a", "03-20", "FAILED"),
        stored("a", "04-03", "RUNNING"),
        stored("b", "03-21", "QUEUED"),
        stored("c", "03-22", "QUEUED"),
        stored("d", "03-22"),
    ]
    table = HistoryTable.from_rows(history(spark, *rows), target)
    log_df = records(
        spark,
        make_published_record("a", "03-21"),
        make_published_record("b", "03-21", "RUNNING"),
        make_published_record("new", "03-21"),
    )
    refresh_stuck(table, PublishedLog(log_df), at("04-04 12:00"))
    assert values(
        table.read(), "query_id", "query_start_time", "status", "load_tag"
    ) == [
        ("a", at("03-20"), "FAILED", None),
        ("a", at("03-21"), "FINISHED", "night"),
        ("a", at("04-03"), "RUNNING", None),
        ("b", at("03-21"), "QUEUED", None),
        ("c", at("03-22"), "QUEUED", None),
        ("d", at("03-22"), "FINISHED", None),
    ]


def test_deduplication_quarantines_removed_rows_and_rerun_rewrites_nothing(
    spark, target
):
    retained_row = stored(
        "a", "04-01", is_final=True, metrics={"read_bytes": "1"}, load_tag="day"
    )
    rows = [
        retained_row,
        retained_row,
        stored("a", "04-02", "RUNNING"),
        stored("a", None),
        stored(None, "04-01"),
        stored("b", "04-03"),
    ]
    table = HistoryTable.from_rows(history(spark, *rows), target)

    assert values(
        repair_duplicates(table), "query_id", "metrics.read_bytes", "load_tag", "copies"
    ) == [
        ("a", "1", "day", 3),
        ("b", None, None, 1),
    ]
    files_before = sorted(table.read().inputFiles())
    repair_duplicates(table)
    assert sorted(table.read().inputFiles()) == files_before
    assert values(table.side_log(REMOVED_ROWS).read(), "reason", "status") == [
        ("duplicate", "FINISHED"),
        ("duplicate", "RUNNING"),
        ("no_query_id", "FINISHED"),
        ("no_start", "FINISHED"),
    ]


@pytest.mark.parametrize("width", [DAY, HOUR])
def test_rollup_matches_full_recompute_after_interruption_and_replay(
    spark, target, width
):
    rows = [
        stored("a", "04-01", "RUNNING"),
        stored("a", "04-01", "QUEUED"),
        stored("b", "04-03", duration=5),
    ]
    table = HistoryTable.from_rows(history(spark, *rows), target, width)
    rollup = DailyRollup(table)
    batch_df = history(spark, stored("a", "04-02", duration=7))
    rollup.rebuild()

    def interrupt_commit(written_df):
        assert values(written_df, "query_id") == [("a",)]
        raise InterruptedError

    table.before_commit = interrupt_commit
    with pytest.raises(InterruptedError):
        rollup.apply(batch_df)
    table.before_commit = None
    for _ in range(2):
        rollup.apply(batch_df)
        expected = [
            (at("04-02"), None, "FINISHED", 1, 7),
            (at("04-03"), None, "FINISHED", 1, 5),
        ]
        assert (
            values(rollup.summary.read()) == values(summarize(table.read())) == expected
        )


def test_rollup_of_hourly_table_includes_other_hours_of_affected_day(spark, target):
    rollup = DailyRollup(
        HistoryTable.from_rows(
            history(spark, stored("a", "04-01 03:00", duration=5)), target, HOUR
        )
    )
    rollup.rebuild()
    rollup.apply(history(spark, stored("b", "04-01 09:00", duration=7)))
    assert values(rollup.read(), "queries", "total_duration") == [(2, 12)]


def test_rows_are_archived_exactly_once_across_interruption_load_and_reset(
    spark, target
):
    rows = [
        *[stored("twice", "03-01")] * 2,
        stored(None, "03-02 11:59"),
        stored("at cutoff", "03-02 12:00"),
    ]
    table = HistoryTable.from_rows(
        history(spark, *rows, stored("young", "03-04"), stored("no start", None)),
        target,
    )

    def interrupt_commit(_written_df):
        raise InterruptedError

    table.before_commit = interrupt_commit
    with pytest.raises(InterruptedError):
        archive_before(table, at("03-05"))
    table.before_commit = None
    table.upsert(history(spark, stored("late", "03-01", load_tag="day")), at("03-01"))
    expected_archive = [(None, None), ("late", "day"), ("twice", None), ("twice", None)]
    for _ in range(2):
        archive_before(table, at("03-02 12:00"))
        assert values(table.read(), "query_id") == [
            ("at cutoff",),
            ("no start",),
            ("young",),
        ]
        assert (
            values(get_archive_table(table).read(), "query_id", "load_tag")
            == expected_archive
        )

    table.create(replace=True)
    table.upsert(history(spark, stored("twice", "03-01")), at("03-01"))
    archive_before(table, at("03-02"))
    assert values(get_archive_table(table).read(), "query_id", "load_tag") == [
        *expected_archive,
        ("twice", None),
    ]


@pytest.mark.parametrize("same_run", [True, False])
def test_erasure_deletes_own_superseded_files_and_reports_those_from_earlier_runs(
    spark, target, same_run
):
    def make_row(start, user_id, executed_as_id):
        user_names = {
            "user_name": f"u{user_id}",
            "executed_as_user_name": f"u{executed_as_id}",
        }
        return stored(
            "q",
            start,
            user_id=user_id,
            executed_as_user_id=executed_as_id,
            load_tag="day",
            **user_names,
        )

    rows = [
        make_row("04-01", 1, 3),
        make_row(None, 4, 2),
        make_row("04-02", 2, 1),
        make_row("04-02", None, None),
    ]
    table = HistoryTable.from_rows(history(spark, *rows), target)
    users_df = make_df(
        spark, "user_id long, is_active boolean", [(1, True), (2, None), (3, False)]
    )
    remaining_folders = erase_departed(
        table if same_run else HistoryTable(spark, target), users_df
    )

    assert values(table.read(), "user_name", "executed_as_user_name", "load_tag") == [
        (None, "u2", "day"),
        ("u1", None, "day"),
        ("u2", "u1", "day"),
        ("uNone", "uNone", "day"),
    ]
    all_files = Path(urlsplit(target.location).path).rglob("*.parquet")
    contents = {
        path.parent: str(pq.ParquetFile(path).read().to_pylist()) for path in all_files
    }
    folders_with_erased_users = {
        folder for folder, text in contents.items() if "u3" in text or "u4" in text
    }
    assert folders_with_erased_users == {
        Path(urlsplit(folder).path) for folder in remaining_folders
    }
    assert len(remaining_folders) == (0 if same_run else 2)
