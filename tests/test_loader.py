"""Tests for the load job's resume point, fetch behavior and run modes."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import isnull, lit, timestamp_seconds

from querytrail import HistoryLoader, HistoryTable, LoadSettings, PublishedLog, Target
from querytrail.clock import DAY, HOUR, midnight, parse_period
from querytrail.loading.loader import UnknownCallerError
from querytrail.scratch import materialize
from querytrail.sources.request import FetchRequest
from querytrail.sources.snapshot import Snapshot
from tests.builders import (
    at,
    make_df,
    history,
    make_published_record,
    records,
    stored,
    values,
)

NOW = at("04-04 20:00")
ANY_TARGET = Target("catalog", "schema", "table")


def make_loader(spark, log_df, target, now=NOW, caller_id=None, **settings):
    return HistoryLoader(
        spark,
        PublishedLog(log_df, caller_id),
        LoadSettings(target, **settings),
        clock=lambda: now,
    )


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("7 days", "03-28"),
        ("24 hours", "04-03"),
        ("1 Week 90 minutes", "03-27 22:30"),
        ("1 month", "03-04"),
    ],
)
def test_backfill_period_is_relative_to_midnight(period, expected):
    assert midnight(NOW) - parse_period(period) == at(expected)


@pytest.mark.parametrize(
    "mistake",
    [
        {"mode": "trigered"},
        {"reset": "no"},
        {"backfill_period": "a week"},
        {"backfill_period": "1 day; DROP TABLE t"},
        {"overlap": -HOUR},
        {"commit_every": -HOUR},
        {"incremental": False, "start_time": NOW},
        {"incremental": False, "end_time": NOW},
        {"incremental": False, "start_time": NOW, "end_time": NOW - HOUR},
    ],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        LoadSettings(ANY_TARGET, **mistake)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param([], "03-28", id="empty table"),
        pytest.param([(None, "RUNNING")], "03-28", id="no start"),
        pytest.param(
            [("04-02", "FINISHED"), ("04-03", "FAILED")], "04-03", id="nothing open"
        ),
        pytest.param(
            [("04-01", "QUEUED"), ("04-02", "RUNNING"), ("04-03", "FAILED")],
            "04-01",
            id="oldest open",
        ),
        pytest.param(
            [("03-31 23:59:59", "RUNNING"), ("04-03", "FAILED")],
            "04-03",
            id="open beyond the lookback",
        ),
        pytest.param(
            [("04-02", "running"), ("04-03", "FAILED")], "04-03", id="other case"
        ),
        pytest.param(
            [("03-01", "RUNNING"), ("03-02", "FAILED")], "03-02", id="only old days"
        ),
    ],
)
def test_resume_point(spark, target, rows, expected):
    table = HistoryTable.from_rows(
        history(spark, *[stored("q", *row, is_final=True) for row in rows]), target
    )
    assert table.resume_point(NOW) == at(expected)


def test_fetch_filters_on_latest_state_as_of_request_time(spark):
    log_df = records(
        spark,
        make_published_record("moved out", "04-02", seen="04-02"),
        make_published_record("moved out", "03-01", seen="04-03"),
        make_published_record("moved in", "03-01", seen="03-01"),
        make_published_record("moved in", "04-02", seen="04-03"),
        make_published_record("ends later", "04-03", "RUNNING"),
        make_published_record("ends later", "04-03", seen="04-05"),
        make_published_record("too early", "04-01 23:59:59.999"),
    )
    fetched_df = PublishedLog(log_df).fetch(
        FetchRequest(at("04-01 23:59:59.999001"), at("04-03"), as_of=NOW)
    )
    assert values(fetched_df, "query_id", "status") == [
        ("ends later", "RUNNING"),
        ("moved in", "FINISHED"),
    ]


def test_fetch_pushes_down_filters_and_prunes_metrics_column(spark, snapshots, setting):
    setting("spark.sql.maxMetadataStringLength", "5000")
    log = PublishedLog(Snapshot(spark, str(snapshots["odd"])).records)
    request = FetchRequest(
        at("04-01"),
        NOW,
        NOW,
        user_ids=[1, 2],
        warehouse_ids=["w0"],
        include_metrics=False,
    )
    plan = log.fetch(request)._jdf.queryExecution().executedPlan().toString()
    for pushed_filter in [
        "GreaterThanOrEqual(query_start_time_ms",
        "In(user_id, [1,2])",
        "EqualTo(warehouse_id,w0)",
    ]:
        assert pushed_filter in plan
    assert "metrics:map" not in plan and "channel_used:map" in plan


def test_id_filters_accept_lists_and_dataframes(spark):
    ids_by_query = {"a": (1, "w1"), "b": (1, "w2"), "c": (2, "w1"), "d": (None, None)}
    log_df = records(
        spark,
        *[
            make_published_record(q, "04-02", user_id=u, warehouse_id=w)
            for q, (u, w) in ids_by_query.items()
        ],
    )

    def fetch_ids(**filters):
        fetched_df = PublishedLog(log_df).fetch(
            FetchRequest(at("04-01"), NOW, NOW, **filters)
        )
        return "".join(query_id for (query_id,) in values(fetched_df, "query_id"))

    assert fetch_ids(user_ids=[], warehouse_ids=None) == "abcd"
    assert fetch_ids(user_ids=[1], warehouse_ids=["w1"]) == "a"
    assert fetch_ids(user_ids=make_df(spark, "id long", [(1,), (1,), (None,)])) == "ab"
    assert fetch_ids(warehouse_ids=make_df(spark, "id string", [])) == ""


def test_dataframe_id_filter_is_applied_before_shuffling_full_records(spark):
    user_change_records = [
        make_published_record("b", "04-02", user_id=1),
        make_published_record("b", "04-02", seen="04-03", user_id=2),
    ]
    log_df = materialize(
        records(
            spark, make_published_record("a", "04-02", user_id=1), *user_change_records
        )
    )
    fetched_df = PublishedLog(log_df).fetch(
        FetchRequest(at("04-01"), NOW, NOW, user_ids=make_df(spark, "id long", [(1,)]))
    )
    above_union, _, below_union = (
        fetched_df._jdf.queryExecution().executedPlan().toString().partition("Union")
    )
    assert "Exchange hashpartitioning" in above_union and "LeftSemi" not in above_union
    assert (
        "BroadcastHashJoin [user_id" in below_union
        and "Exchange hashpartitioning" not in below_union
    )
    assert values(fetched_df, "query_id") == [("a",)]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ({"a": None, "b": "c"}, {"a": "b", "c": None}),
        ({"a": None}, {}),
        ({}, None),
        ({"a": "null"}, {"a": None}),
    ],
)
def test_map_change_detection_is_null_safe(spark, target, before, after):
    table = HistoryTable.from_rows(
        history(spark, stored("a", "04-03", metrics=before)), target
    )
    make_loader(
        spark,
        records(spark, make_published_record("a", "04-03", metrics=after)),
        target,
    ).run()
    assert table.read().first().metrics == after


def test_logs_count_of_out_of_range_timestamps(spark, target, caplog):
    loader = make_loader(
        spark,
        records(
            spark, make_published_record("a", "04-03", query_end_time_ms=2**63 - 1)
        ),
        target,
    )
    loader.run()
    assert (
        "1 records have a query_end_time_ms that no timestamp can hold" in caplog.text
    )
    assert values(loader.table.read(), "query_id", "query_end_time") == [("a", None)]


def test_running_query_is_updated_to_final_state_and_rerun_is_noop(spark, target):
    log_df = records(
        spark,
        make_published_record("slow", "04-03 20:00", "RUNNING"),
        make_published_record("quick", "04-03 21:00"),
        make_published_record("slow", "04-03 20:00", seen="04-04 10:00"),
    )
    files_per_run = []
    for now, status in [
        (at("04-03 22:00"), "RUNNING"),
        (NOW, "FINISHED"),
        (NOW, "FINISHED"),
    ]:
        loader = make_loader(spark, log_df, target, now)
        loader.run()
        assert values(loader.table.read(), "query_id", "status") == [
            ("quick", "FINISHED"),
            ("slow", status),
        ]
        files_per_run.append(loader.table.read().inputFiles())
    assert files_per_run[0] != files_per_run[1] == files_per_run[2]


def test_far_future_start_time_stalls_load_with_warning_instead_of_error(
    spark, target, caplog
):
    HistoryTable.from_rows(
        spark.range(1).select(timestamp_seconds(lit(10**12)).alias("query_start_time")),
        target,
    )
    loader = make_loader(
        spark, records(spark, make_published_record("new", "04-04")), target
    )
    loader.run()
    assert "start in the future" in caplog.text and loader.table.read().count() == 1


def test_interrupted_chunked_backfill_resumes_from_last_commit(spark, target):
    start_times = ["03-28", "03-30 23:59:59.999", "03-31", "04-02", "04-04 20:00"]
    log_df = records(
        spark, *[make_published_record(start, start) for start in start_times]
    )
    interrupted_loader, restarted_loader = (
        make_loader(spark, log_df, target, commit_every=3 * DAY) for _ in range(2)
    )

    def interrupt_second_commit(written):
        if interrupted_loader.table.periods():
            raise InterruptedError

    interrupted_loader.table.before_commit = interrupt_second_commit
    with pytest.raises(InterruptedError):
        interrupted_loader.run()
    assert restarted_loader.next_request(NOW).start == at(start_times[1])
    restarted_loader.run()
    assert values(restarted_loader.table.read(), "query_id") == [
        (start,) for start in start_times
    ]


def test_late_arriving_query_is_loaded_only_with_overlap(spark, target):
    table = HistoryTable.from_rows(
        history(spark, stored("seen", "04-04 10:00")), target
    )
    log_df = records(
        spark,
        make_published_record("seen", "04-04 10:00"),
        make_published_record("late", "04-04 09:30", seen="04-04 11:00"),
    )
    make_loader(spark, log_df, target).run()
    assert values(table.read(), "query_id") == [("seen",)]
    make_loader(spark, log_df, target, overlap=HOUR).run()
    assert values(table.read(), "query_id") == [("late",), ("seen",)]


def test_only_current_user_overrides_user_ids(spark, target):
    log_df = records(
        spark,
        *[
            make_published_record(
                f"by {user}", "04-02", user_id=user, metrics={"a": "1"}
            )
            for user in (1, 2)
        ],
    )
    loader = make_loader(
        spark,
        log_df,
        target,
        caller_id=2,
        user_ids=[1],
        only_current_user=True,
        include_metrics=False,
    )
    loader.run()
    assert values(loader.table.read(), "query_id", isnull("metrics")) == [
        ("by 2", True)
    ]


@pytest.mark.parametrize("caller_id", [None, 0])
def test_rejects_unknown_caller_before_reset(spark, target, caller_id):
    table = HistoryTable.from_rows(history(spark, stored("kept", "04-01")), target)
    with pytest.raises(UnknownCallerError):
        make_loader(
            spark,
            records(spark),
            target,
            caller_id=caller_id,
            only_current_user=True,
            reset=True,
        ).run()
    assert table.read().count() == 1


def record_loader_calls(loader, monkeypatch, stop_after_loads):
    """Run the loader with load, create and compact stubbed out, and return the calls in order."""
    calls = []

    def fake_load(now):
        calls.append("load")
        if calls.count("load") == stop_after_loads:
            loader.stop()

    monkeypatch.setattr(loader, "load", fake_load)
    monkeypatch.setattr(
        loader.table,
        "create",
        lambda replace: calls.append("reset" if replace else "create"),
    )
    monkeypatch.setattr(loader.table, "compact", lambda: calls.append("compact"))
    loader.run()
    return calls


def test_triggered_mode_loads_once_and_compacts(spark, monkeypatch):
    assert record_loader_calls(
        make_loader(spark, None, ANY_TARGET), monkeypatch, 99
    ) == ["create", "load", "compact"]


def test_continuous_mode_resets_once_and_compacts_before_every_eighth_load(
    spark, monkeypatch
):
    loader = make_loader(
        spark,
        None,
        ANY_TARGET,
        mode="continuous",
        reset=True,
        poll_interval=timedelta(0),
    )
    assert record_loader_calls(loader, monkeypatch, 16) == [
        "reset",
        *["load"] * 7,
        "compact",
        *["load"] * 8,
        "compact",
        "load",
    ]


def test_continuous_mode_waits_thirty_seconds_between_loads(spark, monkeypatch):
    loader = make_loader(spark, None, ANY_TARGET, mode="continuous")
    wait_seconds = []
    monkeypatch.setattr(loader._stopped, "wait", wait_seconds.append)
    record_loader_calls(loader, monkeypatch, 2)
    assert wait_seconds == [30, 30]
