"""Tests for merge semantics, both as DataFrame functions and against a stored table."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querytrail.operators.merge import merge_anywhere, merge_history, replace_by_key
from querytrail.plans.common import make_temp_target
from querytrail.scratch import materialize
from querytrail.tables import HistoryTable
from querytrail.tables.history_table import REJECTED_ROWS
from tests.builders import at, make_df, history, in_order, stored, values

START = at("04-02 20:00")
STARTS = ["04-01", "04-01 23:59:59.999999", "04-02", "04-03 12:00", "04-05", None]
STATE_COLUMNS = ("query_id", "query_start_time", "status")


def test_update_applies_nulls_and_preserves_columns_missing_from_batch(spark):
    target_df = history(
        spark, stored("a", "04-02", "RUNNING", error_message="waiting", load_tag="day")
    )
    merged_df = merge_history(
        target_df, history(spark, stored("a", "04-02"), stored("b", "04-03")), START
    )
    assert values(
        merged_df, "query_id", "merge_action", "status", "error_message", "load_tag"
    ) == [
        ("a", "updated", "FINISHED", None, "day"),
        ("b", "inserted", "FINISHED", None, None),
    ]


def test_row_before_lower_bound_is_not_matched(spark):
    merged_df = merge_history(
        history(spark, stored("a", "04-01 23:59")),
        history(spark, stored("a", "04-02")),
        START,
    )
    assert values(merged_df, "merge_action") == [("inserted",), ("kept",)]


def test_merge_requires_start_time(spark, table):
    with pytest.raises(ValueError, match="start time"):
        merge_history(history(spark), history(spark), None)
    with pytest.raises(ValueError, match="start time"):
        table.upsert(history(spark), None)


def test_only_higher_version_overwrites(spark):
    schema = "query_id string, version int, status string"
    target_df = make_df(
        spark,
        schema,
        [("a", 2, "old"), ("b", 2, "old"), ("c", 2, "old"), ("d", None, "old")],
    )
    batch_df = make_df(
        spark,
        schema,
        [("a", 1, "new"), ("b", 2, "new"), ("c", 3, "new"), ("d", 0, "new")],
    )
    merged_df = merge_anywhere(target_df, batch_df, ["version"])
    assert values(merged_df, "query_id", "status") == [
        ("a", "old"),
        ("b", "old"),
        ("c", "new"),
        ("d", "new"),
    ]


def test_replace_by_key_deduplicates_and_matches_null_keys(spark):
    target_df = make_df(
        spark, "key string, value int", [("a", 1), ("a", 2), (None, 3), ("b", 4)]
    )
    batch_df = make_df(spark, "key string, value int", [("a", 5), (None, 6)])
    assert values(replace_by_key(target_df, batch_df, ["key"])) == [
        (None, 6),
        ("a", 5),
        ("b", 4),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    before=st.lists(
        st.tuples(st.sampled_from([*"abcd", None]), st.sampled_from(STARTS)),
        min_size=6,
        max_size=20,
    ),
    batch=st.dictionaries(
        st.sampled_from("abcde"), st.sampled_from(STARTS), min_size=1
    ),
)
def test_table_upsert_matches_row_by_row_merge(spark, before, batch):
    expected, matched_ids = [], set()
    for query_id, start in before:
        if query_id in batch and start and at(start) >= at("04-02"):
            matched_ids.add(query_id)
            expected.append((query_id, at(batch[query_id]), "new"))
        else:
            expected.append((query_id, at(start), "old"))
    expected += [
        (query_id, at(start), "new")
        for query_id, start in batch.items()
        if query_id not in matched_ids
    ]

    table = HistoryTable.from_rows(
        history(spark, *[stored(*row, "old") for row in before]),
        make_temp_target(spark),
    )
    table.upsert(
        history(spark, *[stored(*row, "new") for row in batch.items()]),
        START,
        screened=True,
    )
    assert values(table.read(), *STATE_COLUMNS) == in_order(expected)


def test_upsert_deduplicates_unvalidated_batch_and_quarantines_null_keys(spark, table):
    states = [
        stored("a", "04-02", is_final=True),
        stored("a", "04-03", "RUNNING", is_final=False),
    ]
    table.create()
    for _ in range(2):
        table.upsert(
            history(spark, *states, *states, stored(None, "04-02"), stored("b", None)),
            START,
        )
        assert values(table.read(), *STATE_COLUMNS) == [("a", at("04-02"), "FINISHED")]
    assert (
        values(table.side_log(REJECTED_ROWS).read(), "reason")
        == [("no_query_id",)] * 2 + [("no_start",)] * 2
    )


def test_row_is_unchanged_only_if_it_equals_all_stored_duplicates(spark, target):
    def make_row(query_id, start="04-02", **overrides):
        return stored(query_id, start, **{"metrics": {"a": "1"}, **overrides})

    ids = [
        "same",
        "one copy differs",
        "copy on a later day",
        "metric changed",
        "value changed its column",
    ]
    existing = [
        *[make_row(query_id, duration=5, load_tag="day") for query_id in ids * 2],
        make_row(ids[1]),
        make_row(ids[2], "04-09"),
    ]
    table = HistoryTable.from_rows(history(spark, *existing), target)
    batch = [make_row(query_id, duration=5) for query_id in [*ids[:3], "new"]]
    batch += [
        make_row(ids[3], duration=5, metrics={"a": None}),
        make_row(ids[4], rows_produced=5),
    ]
    changes_df = table.changes_in(
        history(spark, *batch), START, covers=(START, at("04-03"))
    )
    assert values(changes_df, "query_id") == sorted(
        (query_id,) for query_id in [*ids[1:], "new"]
    )


def test_batch_too_large_to_broadcast_is_shuffled_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    target_df, batch_df = (
        materialize(history(spark, stored(query_id, "04-02"))) for query_id in "ab"
    )
    merged_df = merge_history(target_df, batch_df, START)
    merged_df.collect()
    assert "ReusedExchange" in merged_df._jdf.queryExecution().executedPlan().toString()
