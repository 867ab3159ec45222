"""Boundary tests for each report and audit, using small synthetic inputs and hand-calculated results."""

from datetime import date, timedelta

import pytest

from querytrail.clock import HOUR, MICROSECOND, MINUTE
from querytrail.plans import (
    audits,
    capacity,
    lineage,
    records,
    statements,
    usage,
    users,
)
from tests.builders import at, make_published_record, stored, values
from tests.odd_snapshot import write_snapshot

NOON = at("03-10 12:00")
MONDAY = NOON.date()


def row(start=NOON, status="FINISHED", lasts=None, **others):
    """Build a query history row, defaulting to user 1 and warehouse w."""
    end = None if lasts is None else at(start) + lasts
    return (
        stored("q", start, status, user_id=1, warehouse_id="w", query_end_time=end)
        | others
    )


def waited(queue_ms, start=NOON, **others):
    return row(start, metrics={"queue_time_ms": str(queue_ms)}, **others)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, *history_rows, log=(), **tables):
        log_records = [
            {"record_id": record_id, **record} for record_id, record in enumerate(log)
        ]
        snapshot = write_snapshot(
            tmp_path, query_history=history_rows, history_records=log_records, **tables
        )
        return values(plan(spark, str(snapshot)))

    return run_plan


def test_daily_usage_splits_at_midnight_and_ignores_invalid_numbers(run):
    rows = [
        row("03-10", "FAILED", duration=0, metrics={"read_bytes": "9" * 15}),
        row(
            "03-10 23:59:59.999999",
            "failed",
            duration=3,
            metrics={"read_bytes": "9" * 16},
            user_id=None,
        ),
        row("03-11", "CANCELED", duration=-1),
    ]
    assert run(usage.warehouse_daily_usage, *rows) == [
        ("w", MONDAY, None, 2, 1, 0, 1, 3, 1.5, 10**15 - 1),
        ("w", date(2025, 3, 11), None, 1, 0, 1, 1, None, None, None),
    ]


def test_spike_must_exceed_150_percent_of_full_week_median(run):
    daily_counts = {1: 8, 2: 8, 3: 8, 4: 8, 8: 12, 9: 13}
    results = run(
        usage.usage_spikes,
        *[
            row(f"03-0{day}")
            for day, count in daily_counts.items()
            for _ in range(count)
        ],
    )
    assert [result[2:] for result in results] == [
        *[(8, None, False)] * 4,
        (12, 8, False),
        (13, 8, True),
    ]


def test_subtotals_are_distinguished_from_null_values(run):
    results = run(usage.statement_mix, row(status=None, duration=-1), row(duration=5))
    assert [result for result in results if result[0] >= 6] == [
        (6, None, None, None, 1, 1, 0),
        (6, None, None, "FINISHED", 1, 1, 5),
        (7, None, None, None, 2, 1, 5),
    ]


def test_chargeback_bills_each_hour_once_and_prorates_by_duration(run):
    rows = [
        row(duration=1),
        row("03-10 12:59:59", duration=3, user_id=2),
        row("03-10 13:00", duration=9),
    ]
    unbilled_rows = [row("03-11", duration=0), row("04-01", duration=5)]
    tables = {
        "warehouses": [{"warehouse_id": "w", "units_per_hour": 8.0}],
        "workspace_users": [{"user_id": 1, "team": "a"}],
    }
    assert run(usage.team_chargeback, *rows, *unbilled_rows, **tables) == [
        (None, "w", 1, 3, 6.0),
        ("a", "w", 2, 10, 10.0),
    ]


def test_latency_percentiles_use_nearest_rank(run):
    rows = [row(duration=ms) for ms in range(-1, 20)]
    assert run(usage.latency_percentiles, *rows) == [("w", None, 20, 9, 18, 19, 19)]


def test_slowest_queries_break_ties_by_id_and_report_share_of_daily_total(run):
    rows = [row(query_id=query_id, duration=1) for query_id in "edcbaZ"] + [
        row(query_id="Z", duration=5)
    ]
    assert [result[2:] for result in run(usage.slowest_queries, *rows)] == [
        (1, "Z", 5, 0.5),
        *[(rank, query_id, 1, 0.1) for rank, query_id in enumerate("abcd", 2)],
    ]


def test_only_plain_decimals_count_as_numeric_metrics(run):
    rows = [
        row(metrics={"m": text})
        for text in ["-1.5", "4", "1.", ".5", "1e3", " 1", "", None]
    ]
    assert run(usage.metric_summary, *rows) == [(None, "m", 8, 2, -1.5, 4.0, 1.25)]


def test_scan_ratios_require_both_metrics_and_weeks_start_on_monday(run):
    scan_metrics = {
        "read_bytes": "8",
        "read_cache_bytes": "2",
        "read_files_count": "0",
        "pruned_files_count": "0",
    }
    rows = [
        row(
            "03-10",
            metrics=scan_metrics
            | {"spill_to_disk_bytes": "0", "result_from_cache": "TRUE"},
        ),
        row(
            "03-16 23:59:59",
            metrics={
                "read_bytes": "99",
                "spill_to_disk_bytes": "7",
                "result_from_cache": "true",
            },
        ),
    ]
    select_queries = [query | {"statement_type": "SELECT"} for query in rows]
    assert run(usage.scan_efficiency, *select_queries) == [
        ("w", MONDAY, 2, 1, 0.25, None, 1, 7)
    ]


def test_queue_pressure_flags_hour_when_exactly_25_percent_wait_one_second(run):
    hourly_waits = [[1000] * 2 + [999] * 6, [1000] * 2, [1000] * 2 + [0] * 7, [5000]]
    rows = [
        waited(queue_ms, NOON + hour * HOUR)
        for hour, waits in enumerate(hourly_waits)
        for queue_ms in waits
    ]
    assert run(capacity.queue_pressure, *rows) == [("w", NOON, 2, 10, 4, 9994)]


def test_back_to_back_queries_are_not_concurrent(run):
    rows = [
        row("03-09 23:00", lasts=20 * HOUR),
        row(lasts=HOUR),
        row(NOON + HOUR, lasts=HOUR),
        row(lasts=0 * HOUR),
    ]
    assert run(capacity.peak_concurrency, *rows)[1] == ("w", MONDAY, 2, 2, NOON)


def test_busy_time_counts_overlaps_once_and_stops_at_month_end(run):
    rows = [
        row("03-31 23:30", lasts=HOUR),
        row("03-31 23:20", lasts=20 * MINUTE),
        row("03-31 22:59", lasts=MINUTE),
    ]
    assert run(capacity.hourly_busy_time, *rows) == [
        ("w", at("03-31 22:00"), 1, 60_000, 60_000),
        ("w", at("03-31 23:00"), 2, 3_000_000, 2_400_000),
    ]


def test_query_starting_exactly_at_auto_stop_extends_uptime(run):
    after_auto_stop = NOON + 20 * MINUTE + MICROSECOND
    assert run(
        capacity.warehouse_uptime, row(), row(NOON + 10 * MINUTE), row(after_auto_stop)
    ) == [
        ("w", NOON, NOON + 20 * MINUTE, 2, 1),
        ("w", after_auto_stop, after_auto_stop + 10 * MINUTE, 1, 1),
    ]


def test_idle_gap_equal_to_auto_stop_timeout_is_not_a_cold_start(run):
    warehouses = [{"warehouse_id": "w", "units_per_hour": 60.0, "auto_stop_mins": 5}]
    one_min, five_min, *_ = run(
        capacity.auto_stop_options,
        row(lasts=MINUTE),
        row(NOON + 6 * MINUTE),
        warehouses=warehouses,
    )
    assert (one_min[1:4], one_min[5], five_min[1:4], five_min[5]) == (
        (1, False, 2),
        pytest.approx(3),
        (5, True, 1),
        pytest.approx(11),
    )


def test_noisy_neighbour_window_includes_query_start_and_excludes_end(run):
    end = NOON + 10 * MINUTE
    other_user_queries = [
        waited(1000, user_id=2),
        waited(999, end - MICROSECOND, user_id=2),
        waited(5000, end, user_id=2),
    ]
    shorter_same_user_query = waited(7000, lasts=10 * MINUTE - MICROSECOND)
    results = run(
        capacity.noisy_neighbours,
        row(lasts=10 * MINUTE),
        shorter_same_user_query,
        *other_user_queries,
    )
    assert results == [("q", "w", 1, NOON, end, 2, 1, 1000)]


def test_top_users_stop_at_exactly_80_percent_of_task_time(run):
    rows = [
        row(user_id=user, metrics={"task_total_time_ms": str(ms)})
        for user, ms in [(3, 20), (2, 20), (9, 60)]
    ]
    assert run(users.heaviest_users, *rows) == [
        ("w", 2, 2, None, None, 20, 0.8),
        ("w", 9, 1, None, None, 60, 0.6),
    ]


def test_session_continues_across_midnight_after_gap_of_exactly_30_minutes(run):
    starts = ["03-10 23:45", "03-11 00:15", "03-11 00:45:00.000001"]
    assert run(users.user_sessions, *map(row, starts)) == [
        (1, at(starts[0]), at(starts[1]), 2, 0, 1, 0),
        (1, at(starts[2]), at(starts[2]), 1, 0, 1, 0),
    ]


def test_run_as_users_with_null_flag_are_inactive_and_unlisted_users_have_no_team(run):
    rows = [
        row(executed_as_user_id=n, statement_type=kind)
        for n, kind in enumerate(["DROP", "DROP", "drop"], 1)
    ]
    assert run(
        users.run_as_audit,
        *rows,
        workspace_users=[{"user_id": user, "team": "a"} for user in (1, 2)],
    ) == [
        (1, 2, 1, 1, NOON, NOON, "inactive", True),
        (1, 3, 1, 0, NOON, NOON, "unlisted", None),
    ]


def test_rolling_active_users_use_7_and_28_day_windows(run):
    rows = [
        row("03-01"),
        *[row(day, user_id=2) for day in ("03-07", "03-08", "03-28", "03-29")],
    ]
    expected = [(1, 1, 1, 1), (1, 2, 2, 1), (1, 1, 2, 0), (1, 1, 2, 0), (1, 1, 1, 0)]
    assert [result[1:] for result in run(users.rolling_active_users, *rows)] == expected


def test_exactly_150_percent_of_lower_median_is_not_a_regression(run):
    baseline_ms = [1, 10, 11, 99]
    times_by_query = {
        "a 1": (baseline_ms, [15] * 3),
        "b 'x'": (baseline_ms, [16] * 3),
        "c": (baseline_ms, [99] * 2),
    }
    rows = [
        row(
            query_text=text,
            channel_used={"version": version},
            metrics={"execution_time_ms": str(ms)},
        )
        for text, times_per_version in times_by_query.items()
        for version, times in zip(("7.3", "7.4"), times_per_version)
        for ms in times
    ]
    assert run(statements.version_regressions, *rows) == [
        ("w", "a ?", 4, 3, 10, 15, False),
        ("w", "b ?", 4, 3, 10, 16, True),
    ]


def test_read_counts_as_rerun_up_to_exactly_one_hour_after_earlier_read(run):
    starts = [NOON, NOON, NOON + HOUR, NOON + 2 * HOUR + MICROSECOND]
    rows = [
        row(start, statement_type="SELECT", query_text="x", duration=7)
        for start in starts
    ]
    assert run(statements.repeated_reads, *rows) == [("w", 4, 1, 1, 7)]


def test_schedule_requires_75_percent_of_gaps_within_5_percent_tolerance(run):
    regular_gaps = [570, 630, *[600] * 7]
    gaps = {
        "on time": [*regular_gaps, 5, 631, 9000],
        "more strays": [*regular_gaps, 5, 569, 631, 9000],
        "too fast": [599] * 12,
    }
    starts = [
        (text, sum(seconds[:count]))
        for text, seconds in gaps.items()
        for count in range(len(seconds) + 1)
    ]
    rows = [
        row(NOON + timedelta(seconds=offset), query_text=text)
        for text, offset in starts
    ]
    assert run(statements.scheduled_workloads, *rows) == [(1, "on time", 13, 600, 9)]


def test_error_class_is_parsed_only_from_leading_brackets(run):
    rows = [
        row(status="FAILED", error_message=text)
        for text in [" \n[A_1] x", "x [A_1]", "[a]", "\t"]
    ]
    assert [
        (result[0], result[2], result[-1])
        for result in run(statements.error_classes, *rows)
    ] == [
        ("A_1", 1, 0.25),
        ("NO_MESSAGE", 1, 0.25),
        ("UNCLASSIFIED", 2, 0.5),
    ]


def test_recovery_starts_strictly_after_failure_and_within_one_hour(run):
    failures = [
        row(start, "FAILED") for start in (NOON - HOUR - MICROSECOND, NOON - HOUR, NOON)
    ]
    rows = [
        query | {"query_text": "x"}
        for query in [*failures, row(query_id="b"), row(query_id="a")]
    ]
    results = run(statements.failure_recovery, *rows)
    assert [result[3:] for result in results] == [
        (None, None),
        ("a", NOON),
        (None, None),
    ]


def test_statement_can_both_write_and_read_its_target_table(run):
    sql = "INSERT INTO `C`.s.t SELECT * FROM c.s.t JOIN c.s.u JOIN c.s.u"
    assert run(lineage.table_usage, row(query_text=sql, statement_type="INSERT")) == [
        ("c.s.t", 1, 1, 1, NOON, NOON),
        ("c.s.u", 1, 0, 1, NOON, None),
    ]


def test_load_requests_use_inclusive_bounds_and_report_first_validation_error(run):
    log = [
        make_published_record("a", "04-03", user_id=1),
        make_published_record("b", "04-04 12:00"),
        make_published_record("c", "04-02 23:59:59.999"),
    ]
    valid_request = {
        "catalog_name": "c",
        "schema_name": "s",
        "table_name": "t",
        "backfill_period": "24 hours",
    }
    overrides = [
        {},
        {"user_ids": [None, 1]},
        {"table_name": "", "only_current_user": True},
        {"only_current_user": True},
    ]
    overrides.append({"backfill_period": "1 week"})
    requests = [
        valid_request | override | {"request_id": request_id}
        for request_id, override in enumerate(overrides)
    ]
    assert [
        result[1:]
        for result in run(records.requested_loads, log=log, load_requests=requests)
    ] == [
        ("ok", 2, 1),
        ("ok", 1, 1),
        *[(error, None, None) for error in ("no_name", "no_user", "no_range")],
    ]


def test_only_last_slice_includes_its_end_and_page_size_is_1000(run):
    log = [
        make_published_record(f"{n:04}", "03-21" if n < 1000 else "03-21 06:00")
        for n in range(2001)
    ]
    first, second, third, *_, last = run(
        records.sliced_history_scan,
        log=[*log, make_published_record("z", "04-04 12:00")],
    )
    assert [time_slice[2:] for time_slice in (first, second, third, last)] == [
        (1000, 1, "0000", "0999"),
        (1001, 2, "1000", "2000"),
        (0, 0, None, None),
        (1, 1, "z", "z"),
    ]


def test_query_is_out_of_order_only_if_strictly_newer_query_arrives_strictly_earlier(
    run,
):
    offsets = {
        "fast": (2, 3),
        "same sight": (1, 3),
        "same start": (2, 6),
        "overtaken": (1, 4),
    }
    format_time = "04-01 00:00:0{}".format
    log = [
        make_published_record(query_id, format_time(start), seen=format_time(seen))
        for query_id, (start, seen) in offsets.items()
    ]
    assert run(audits.late_arrival_lag, log=log) == [(None, 4, 1, 2000, 4000, 4000)]


def test_zero_duration_and_repeated_null_ids_add_no_extra_violations(run):
    rows = [row(lasts=0 * HOUR, is_final=True), row(lasts=-MICROSECOND)]
    rows += [stored(None, None, None), stored(None, NOON, "RUNNING")]
    results = run(audits.history_quality_rules, *rows, workspace_users=[{"user_id": 1}])
    assert {rule: violations for rule, violations, _ in results if violations} == {
        **dict.fromkeys(
            ["no_start", "unknown_status", "end_before_start", "ended_not_final"], 1
        ),
        **dict.fromkeys(["no_query_id", "doubled_id", "unknown_warehouse"], 2),
    }


def test_reconciliation_window_includes_start_and_excludes_end(run):
    log = [
        make_published_record("a", "03-21"),
        make_published_record("b", "04-02 12:00"),
        make_published_record("c", "03-01"),
        make_published_record("d", "03-22"),
    ]
    rows = [stored("c", "03-22"), stored("d", "03-22"), *[stored("e", "03-22")] * 2]
    assert run(audits.load_reconciliation, *rows, log=log) == [
        ("a", "missing", 0, "FINISHED"),
        ("c", "stale", 1, "FINISHED"),
        ("e", "not_in_source", 2, None),
    ]


def test_gap_spans_empty_hour_and_ends_at_hour_with_exactly_half_missing(run):
    log = [
        make_published_record(query_id, f"03-25 {hour}:00")
        for query_id, hour in zip("abcd", (10, 12, 13, 13))
    ]
    assert run(audits.history_gaps, stored("d", None), log=log) == [
        (at("03-25 10:00"), at("03-25 13:00"), 2, 2)
    ]


def test_merge_dry_run_uses_inclusive_lower_bound_and_ignores_map_order(run):
    old_values = {
        "status": "RUNNING",
        "error_message": "waiting",
        "metrics": {"a": None, "b": "1"},
    }
    log = [
        make_published_record("q", "03-28", duration=5, metrics={"b": "1", "a": None})
    ]
    rows = [
        stored("q", start) | old_values for start in ("03-28", "03-27 23:59:59.999999")
    ]
    results = run(audits.merge_field_changes, *rows, log=log)
    assert [result for result in results if result[1:] != (0, 0, 0, 1)] == [
        ("duration", 1, 0, 0, 0),
        ("error_message", 0, 1, 0, 0),
        ("status", 0, 0, 1, 0),
    ]


def test_warehouse_backlog_includes_missing_query_exactly_at_resume_point(run):
    starts = {"reached": "04-01", "skipped": "03-31 23:59:59.999", "q": "04-04 12:00"}
    log = [
        make_published_record(query_id, start, warehouse_id="w")
        for query_id, start in starts.items()
    ]
    rows = [row("04-01", "QUEUED"), row("03-31 23:59:59", "RUNNING"), row("04-02")]
    assert run(audits.warehouse_resume_backlog, *rows, log=log) == [
        ("w", at("04-01"), 2, 1, 1)
    ]
