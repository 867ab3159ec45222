"""Tests for table creation, layout, partition rewrites and recovery from interrupted writes."""

import dataclasses
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    sha2,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from querytrail import HistoryLoader, LoadSettings, PublishedLog
from querytrail.clock import DAY, HOUR
from querytrail.schema import HISTORY_COLUMNS
from querytrail.tables import BatchLog, HistoryTable, Target, batch_log, partitioned
from tests.builders import (
    at,
    make_df,
    history,
    make_published_record,
    records,
    stored,
    values,
)


def files(table) -> dict[Path, str]:
    """Map each of the table's data files to its partition value."""
    paths = [Path(unquote(urlsplit(uri).path)) for uri in table.read().inputFiles()]
    return {path: path.parent.name.partition("=")[2] for path in paths}


def read_start_times_in_file_order(paths) -> list:
    return sum(
        sorted(
            pq.ParquetFile(path).read()["query_start_time"].to_pylist()
            for path in paths
        ),
        [],
    )


def make_single_day_df(spark, num_rows: int):
    start = timestamp_seconds(
        unix_seconds(lit(at("04-01"))) + col("id") * 7919 % 86_400
    )
    return spark.range(num_rows).select(
        col("id").cast("string").alias("query_id"), start.alias("query_start_time")
    )


@pytest.fixture
def width():
    return DAY


@pytest.fixture
def filled(spark, target, width):
    rows = [
        stored("a", "04-01", "RUNNING"),
        stored("b", "04-02", "RUNNING"),
        stored("c", "04-03"),
        stored("d", None),
    ]
    return HistoryTable.from_rows(history(spark, *rows), target, width)


@pytest.mark.parametrize("names", [("", "s", "t"), ("c", None, "t"), ("c", "s", "")])
def test_target_rejects_incomplete_name(names):
    with pytest.raises(ValueError, match="has no"):
        Target(*names)


def test_create_rejects_other_catalog_without_side_effects(spark):
    with pytest.raises(ValueError, match="not in elsewhere"):
        HistoryTable(spark, Target("elsewhere", "never_made", "history")).create()
    assert not spark.catalog.databaseExists("never_made")


def test_creates_missing_schema_and_table_with_column_comments(spark):
    target = Target("spark_catalog", "made_on_demand", "select")
    HistoryTable(spark, target).create()
    columns = [
        column
        for column in spark.catalog.listColumns(target.sql)
        if not column.isPartition
    ]
    assert tuple(column.name for column in columns) == HISTORY_COLUMNS
    assert len(columns) == 20 and all(column.description for column in columns)


def test_create_preserves_existing_table_and_replace_empties_it_without_deleting_files(
    spark, target
):
    table = HistoryTable.from_rows(
        history(spark, stored("a", "04-01", load_tag="day")), target
    )
    old_files = files(table)
    table.create()
    assert values(table.read(), "query_id", "load_tag") == [("a", "day")]
    table.create(replace=True)
    assert tuple(table.read().columns) == HISTORY_COLUMNS and table.read().isEmpty()
    assert all(path.exists() for path in old_files)


def test_create_rejects_existing_table_with_different_partitioning(spark, table):
    BatchLog(spark, table.target).put(make_df(spark, "id int", [(1,)]))
    with pytest.raises(ValueError, match="not partitioned by query_start_date"):
        table.create()


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    files_before = files(filled)
    filled.upsert(history(spark, stored("b", "04-02")), at("04-01"))
    assert [day for path, day in files(filled).items() if path not in files_before] == [
        "2025-04-02"
    ]
    assert [Path(folder).name for folder in filled.superseded_folders()] == [
        "query_start_date=2025-04-02"
    ]


@pytest.mark.parametrize("by_stream", [False, True])
def test_single_row_update_rewrites_only_its_hourly_partition(spark, target, by_stream):
    starts = [f"04-03 {hour:02}:{minute}" for hour in range(24) for minute in (10, 50)]
    running_start = "04-03 07:10"
    rows = [
        stored(start, start, "RUNNING" if start == running_start else "FINISHED")
        for start in starts
    ]
    files_before = files(HistoryTable.from_rows(history(spark, *rows), target, HOUR))
    source = PublishedLog(
        records(spark, *[make_published_record(start, start) for start in starts])
    )
    loader = HistoryLoader(
        spark, source, LoadSettings(target), clock=lambda: at("04-04")
    )
    if by_stream:
        loader.table.upsert_anywhere(
            history(spark, stored(running_start, running_start))
        )
    else:
        loader.run()
    assert [
        hour for path, hour in files(loader.table).items() if path not in files_before
    ] == ["2025-04-03T07"]
    assert values(loader.table.read(), "status") == [("FINISHED",)] * 48
    in_range_df = loader.table.read_between(at("04-03 07:30"), at("04-03 08:30"))
    assert (
        values(in_range_df, "query_id") == [("04-03 07:50",), ("04-03 08:10",)]
        and len(in_range_df.inputFiles()) == 2
    )


def test_continuous_load_creates_hourly_table_but_preserves_existing_partitioning(
    spark, filled
):
    for reset, expected_width in [(False, DAY), (True, HOUR)]:
        HistoryLoader(
            spark, None, LoadSettings(filled.target, mode="continuous", reset=reset)
        ).prepare()
        assert HistoryTable(spark, filled.target).width == expected_width


def test_location_with_special_characters_is_preserved(spark, target, tmp_path):
    location = tmp_path / "it's 100% größe"
    df = history(spark, stored("a", "04-01"), stored("b", "04-02"))
    table = HistoryTable.from_rows(
        df, dataclasses.replace(target, location=str(location))
    )
    table.upsert(history(spark, stored("b", "04-02", "FAILED")), at("04-01"))
    assert table.compact() == set()
    assert values(table.read(), "status") == [("FAILED",), ("FINISHED",)]
    assert all(location in path.parents for path in files(table))
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "query_start_date=2025-04-02"
    ]


def test_upsert_drops_emptied_partition(spark, filled):
    filled.upsert(history(spark, stored("b", "04-05")), at("04-01"))
    assert filled.periods() == {at("04-01"), at("04-03"), at("04-05"), None}
    assert filled.read().count() == 4


def test_upsert_evolves_schema_and_matches_columns_by_name(spark, filled):
    batch_df = history(spark, stored("b", "04-02")).withColumn("cost.eur", lit(2.5))
    filled.upsert(batch_df, at("04-02"))
    reordered_df = make_df(
        spark,
        "`COST.EUR` int, query_start_time timestamp, query_id string",
        [(7, at("04-03"), "c")],
    )
    filled.upsert(reordered_df, at("04-03"))
    assert values(filled.read(), "query_id", "status", "`cost.eur`")[:3] == [
        ("a", "RUNNING", None),
        ("b", "FINISHED", 2.5),
        ("c", "FINISHED", 7.0),
    ]


def test_failed_write_leaves_table_unchanged(filled):
    rows_before = values(filled.read(), "query_id", "status")
    failing_expr = when(
        col("query_id") == "c", raise_error("made-up failure")
    ).otherwise("lost")
    with pytest.raises(PySparkException, match="made-up failure"):
        filled.overwrite_periods(
            filled.read().withColumn("status", failing_expr), filled.periods()
        )
    assert values(filled.read(), "query_id", "status") == rows_before


@pytest.mark.parametrize("width", [DAY, HOUR])
@pytest.mark.parametrize("statements_done", range(5))
def test_upsert_is_atomic_when_interrupted_between_catalog_changes(
    spark, filled, monkeypatch, statements_done
):
    rows_before = values(filled.read(), "query_id", "query_start_time", "status")
    remaining_calls = iter(range(statements_done))
    original_alter = filled._alter

    def alter_until_interrupted(clause):
        if next(remaining_calls, None) is None:
            raise InterruptedError
        original_alter(clause)

    monkeypatch.setattr(filled, "_alter", alter_until_interrupted)
    with pytest.raises(InterruptedError):
        filled.upsert(
            history(spark, stored("a", "04-01"), stored("b", "04-04")), at("04-01")
        )

    recovered_table = HistoryTable(spark, filled.target)
    recovered_table.create()
    rows_after = [
        ("a", at("04-01"), "FINISHED"),
        ("b", at("04-04"), "FINISHED"),
        *rows_before[2:],
    ]
    assert values(recovered_table.read(), "query_id", "query_start_time", "status") == (
        rows_after if statements_done else rows_before
    )


def test_concurrent_write_conflict_raises_and_preserves_other_commit(spark, filled):
    other_writer = HistoryTable(spark, filled.target)
    filled.before_commit = lambda written_df: other_writer.upsert(
        history(spark, stored("other", "04-01")), at("04-01")
    )
    with pytest.raises(RuntimeError, match="another writer"):
        filled.upsert(history(spark, stored("own", "04-01")), at("04-01"))
    assert values(filled.read_periods([at("04-01")]), "query_id") == [
        ("a",),
        ("other",),
    ]


def test_timestamps_remain_ltz_when_session_defaults_to_ntz(table, setting):
    setting("spark.sql.timestampType", "TIMESTAMP_NTZ")
    table.create()
    table.widen(
        StructType.fromDDL("TIMESTAMP struct<a: int, TIMESTAMP: array<timestamp_ltz>>")
    )
    assert "ntz" not in table.read().schema.simpleString()


def test_writer_deletes_only_its_own_superseded_folders(spark, filled, monkeypatch):
    monkeypatch.setattr(partitioned, "READER_GRACE_SECONDS", 0)
    existing_files = files(filled)
    new_writer = HistoryTable(spark, filled.target)
    new_writer.upsert(history(spark, stored("a", "04-01")), at("04-01"))
    (new_file,) = set(files(new_writer)) - set(existing_files)
    new_writer.upsert(history(spark, stored("a", "04-01", "FAILED")), at("04-01"))
    assert (
        all(path.exists() for path in existing_files)
        and not new_file.parent.parent.exists()
    )
    new_writer.upsert(
        history(spark, stored("a", "04-01"), stored("b", "04-02")), at("04-01")
    )
    new_writer.upsert(history(spark, stored("a", "04-01", "FAILED")), at("04-01"))
    assert values(new_writer.read(), "status") == [("FAILED",), *[("FINISHED",)] * 3]


def test_compaction_merges_small_files_and_splits_large_partitions_into_disjoint_ranges(
    spark, target
):
    base_seconds = unix_seconds(lit(at("04-01")))
    offset_seconds = when(col("id") >= 30, col("id") * 7919 % 86_400).when(
        col("id") >= 15, 86_400 + col("id")
    )
    df = spark.range(20_000).select(
        sha2(col("id").cast("string"), 256).alias("query_id"),
        timestamp_seconds(base_seconds + offset_seconds).alias("query_start_time"),
    )
    table = HistoryTable.from_rows(df.repartition(12), target, shuffle=False)
    assert table.compact(file_bytes=500_000) == {at("04-01"), at("04-02"), None}

    assert values(table.read(), *df.columns) == values(df)
    large_partition_files = [
        path for path, day in files(table).items() if day == "2025-04-01"
    ]
    assert (
        1 < len(large_partition_files) <= 6
        and len(files(table)) == len(large_partition_files) + 2
    )
    starts = read_start_times_in_file_order(large_partition_files)
    assert starts == sorted(starts)
    assert table.compact(file_bytes=500_000, recheck=True) == set()


@pytest.mark.parametrize("overlapping_files", [4, 7])
def test_compaction_clusters_overlapping_files_regardless_of_file_count(
    spark, target, overlapping_files
):
    table = HistoryTable.from_rows(
        make_single_day_df(spark, 4000).repartition(overlapping_files),
        target,
        shuffle=False,
    )
    assert table.compact(file_rows=1000) == {at("04-01")}
    starts = read_start_times_in_file_order(files(table))
    assert len(files(table)) == 4 and len(starts) == 4000 and starts == sorted(starts)
    assert table.compact(file_rows=1000, recheck=True) == set()


def test_multi_file_partition_is_clustered_on_write_and_checked_only_once(
    spark, target, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = HistoryTable.from_rows(make_single_day_df(spark, 8000), target)
    assert len(files(table)) == 8 and table.compact(file_rows=1000) == set()
    for path in files(table):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    table.upsert(history(spark, stored("later", "04-02")), at("04-02"))
    assert table.compact() == set()


@pytest.mark.parametrize("width", [DAY, HOUR])
def test_compaction_sorts_at_most_one_table_partition_per_task(spark, target, width):
    starts = [None, *[f"04-0{day}" for day in range(1, 8)]]
    df = history(
        spark,
        *[
            stored(f"q{number}-{start}", start)
            for number in range(12)
            for start in starts
        ],
    )
    table = HistoryTable.from_rows(
        df.repartitionByRange(4, "query_id"), target, width, shuffle=False
    )
    assert table.compact() == set(map(at, starts))
    task_ids = [path.name.split("-")[1] for path in files(table)]
    assert len(task_ids) == len(set(task_ids)) == len(starts)
    assert values(table.read(), "query_id", "query_start_time") == values(
        df, "query_id", "query_start_time"
    )


def test_compaction_distributes_identical_rows_across_files(spark, target):
    table = HistoryTable.from_rows(
        history(spark, *[stored("a", "04-01")] * 3000).repartition(9),
        target,
        shuffle=False,
    )
    table.compact(file_rows=1000)
    assert len(files(table)) == 3 and table.read().count() == 3000
    assert table.compact(file_rows=1000, recheck=True) == set()


def test_range_scan_prunes_partitions_and_files_have_timestamp_statistics(filled):
    for path, day in files(filled).items():
        if day == "2025-04-02":
            start_column = (
                pq.ParquetFile(path)
                .metadata.row_group(0)
                .column(HISTORY_COLUMNS.index("query_start_time"))
            )
            assert start_column.statistics.min == at("04-02")
        else:
            # Corrupt the file so that any attempt to read it fails.
            path.write_bytes(b"not parquet")
    assert values(filled.read_between(at("04-02"), at("04-02 12:00")), "query_id") == [
        ("b",)
    ]


def test_load_prunes_partitions_outside_lookback_window(spark, target):
    rows = [
        stored("old", "03-01"),
        stored("no start", None),
        stored("open", "04-03", "RUNNING"),
    ]
    table = HistoryTable.from_rows(history(spark, *rows), target)
    for path, day in files(table).items():
        if day != "2025-04-03":
            # Corrupt the file so that any attempt to read it fails.
            path.write_bytes(b"not parquet")
    source = PublishedLog(records(spark, make_published_record("open", "04-03")))
    HistoryLoader(spark, source, LoadSettings(target), clock=lambda: at("04-04")).run()
    assert values(table.read_periods([at("04-03")]), "status") == [("FINISHED",)]


def test_out_of_range_start_times_share_one_partition(spark, table):
    far_future_df = spark.range(1, 4).select(
        timestamp_seconds(col("id") * 10**12).alias("query_start_time")
    )
    table.create()
    table.overwrite_periods(far_future_df)
    assert len(table.periods()) == 1
    assert values(table.read(), unix_seconds("query_start_time")) == [
        (10**12,),
        (2 * 10**12,),
        (3 * 10**12,),
    ]


def test_batch_log_overwrites_replayed_batch_and_appends_batches_without_id(
    spark, target
):
    log = BatchLog(spark, target)
    for value, batch_id in [(1, 0), (2, 0), (3, 1), (4, None), (4, None)]:
        log.put(make_df(spark, "value int", [(value,)]), batch_id)
    assert values(log.read()) == [(2,), (3,), (4,), (4,)]


def test_batch_log_compacts_partitions_and_keeps_replays_idempotent(
    spark, target, monkeypatch
):
    monkeypatch.setattr(batch_log, "FOLD_EVERY", 2)
    log = BatchLog(spark, target)
    batches = [[] if number in (1, 4) else [(number,)] for number in range(9)]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            log.put(make_df(spark, "value int", rows), batch_id)
    assert values(log.read()) == sum(batches, [])
    assert spark.sql(f"SHOW PARTITIONS {target.sql}").count() <= 2
