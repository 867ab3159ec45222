"""Tests for compaction at the end of a restarted load. All data is synthetic."""

import pyarrow.parquet as pq
import pytest

from querytrail import HistoryLoader, LoadSettings, PublishedLog
from querytrail.tables import HistoryTable
from tests.builders import at, history, make_published_record, records, stored, values


def test_restarted_load_compacts_each_daily_partition_in_separate_task(spark, target):
    rows = [
        stored(f"q{i}-{day}", f"04-0{day}") for i in range(12) for day in range(1, 9)
    ]
    table = HistoryTable.from_rows(
        history(spark, *rows).repartitionByRange(4, "query_id"), target, shuffle=False
    )
    source = PublishedLog(records(spark, make_published_record("new", "04-09")))
    interrupted, restarted = (
        HistoryLoader(spark, source, LoadSettings(target), lambda: at("04-10"))
        for _ in range(2)
    )

    def interrupt_commit(_written):
        raise InterruptedError

    interrupted.table.before_commit = interrupt_commit
    with pytest.raises(InterruptedError):
        interrupted.run()
    restarted.run()

    compacted_files = table.read_between(at("04-01"), at("04-08 12:00")).inputFiles()
    task_ids = [path.rpartition("/")[2].split("-")[1] for path in compacted_files]
    assert len(task_ids) == len(set(task_ids)) == 8
    assert values(table.read(), "query_id") == sorted(
        [("new",), *[(row["query_id"],) for row in rows]]
    )


def test_partition_over_sort_limit_is_split_even_if_it_fits_one_file(
    spark, target, monkeypatch
):
    monkeypatch.setattr(HistoryTable, "max_sorted_rows", 200, raising=False)
    starts = [
        f"04-01 {hour:02}:{minute:02}" for hour in range(10) for minute in range(60)
    ]
    df = history(spark, *[stored(f"q{start}", start) for start in starts])
    table = HistoryTable.from_rows(df.repartition(5), target, shuffle=False)
    assert table.compact() == {at("04-01")}
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in table.read().inputFiles()
    ]
    assert len(rows_per_file) == 3 and max(rows_per_file) <= 250
    assert values(table.read(), "query_id", "query_start_time") == values(
        df, "query_id", "query_start_time"
    )
    assert table.compact(recheck=True) == set()
