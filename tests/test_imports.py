"""Tests for importing export files and recorded pages. Malformed inputs are synthetic and deliberately corrupted."""

import gzip
import json
import os

from pyspark.sql.functions import substring_index

from querytrail.loading.imports import (
    REJECTED_LINES,
    REJECTED_PAGES,
    import_lines,
    import_pages,
)
from querytrail.schema import HISTORY_COLUMNS
from querytrail.sources.exports import read_export_lines, stream_export_lines
from querytrail.sources.snapshot import PAGES_SCHEMA
from querytrail.streaming.loads import ExportStreamLoad
from querytrail.tables import HistoryTable
from tests.builders import at, make_df, history, ms, stored, values


def line(query_id, status, start="04-01"):
    return json.dumps(
        {"query_id": query_id, "status": status, "query_start_time_ms": ms(start)}
    )


def write_landed_file(directory, name, landed_at, *lines):
    content = "\n".join(lines).encode()
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    os.utime(directory / name, (at(landed_at).timestamp(),) * 2)


def file_basename():
    return substring_index("file_name", "/", -1)


def test_import_keeps_last_record_of_latest_file_across_splits(
    spark, target, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    table = HistoryTable.from_rows(
        history(spark, stored("a", "03-01", "stored")), target
    )
    write_landed_file(
        tmp_path,
        "z.jsonl.gz",
        "04-01",
        line("a", "earlier file"),
        line("b", "only state"),
    )
    write_landed_file(
        tmp_path,
        "a.jsonl",
        "04-02",
        *[line("a", f"state {n}") for n in range(200)],
        "",
        '{"query_id":',
    )

    assert import_lines(read_export_lines(spark, str(tmp_path)), table) == (202, 2)
    assert tuple(table.read().columns) == HISTORY_COLUMNS
    assert values(table.read(), "query_id", "status") == [
        ("a", "state 199"),
        ("b", "only state"),
    ]
    assert values(
        table.side_log(REJECTED_LINES).read(), file_basename(), "line_text", "reason"
    ) == [
        ("a.jsonl", "", "blank"),
        ("a.jsonl", '{"query_id":', "malformed"),
    ]


def test_stream_ingests_each_file_once_including_late_arrivals(spark, table, tmp_path):
    landing_dir = tmp_path / "inbox"

    def process_available_files():
        job = ExportStreamLoad(table)
        stream_df = stream_export_lines(spark, str(landing_dir))
        job.start(
            stream_df, str(tmp_path / "progress"), availableNow=True
        ).awaitTermination()
        return job

    write_landed_file(landing_dir, "new.jsonl", "04-20", line("a", "newer"), "oops")
    process_available_files()
    write_landed_file(
        landing_dir,
        "late.jsonl",
        "04-01",
        line("a", "older", start="03-30"),
        line("b", "only state"),
    )
    job = process_available_files()

    assert values(table.read(), "query_id", "status") == [
        ("a", "newer"),
        ("b", "only state"),
    ]
    assert values(
        job.result(), file_basename(), "accepted", "rejected", "current_rows"
    ) == [
        ("late.jsonl", 2, 0, 1),
        ("new.jsonl", 1, 1, 1),
    ]
    assert values(job.quarantine.read(), "line_text") == [("oops",)]


def test_invalid_pages_and_records_are_quarantined_with_page_id(spark, table):
    def make_page(*json_records):
        return '{"res":[' + ",".join(json_records) + "]}"

    pages = [
        (
            1,
            at("04-02"),
            200,
            None,
            make_page(line("a", "first"), '{"query_id":"b"}', line("a", "last")),
        ),
        (2, at("04-01"), 200, None, make_page(line("a", "earlier fetch"))),
        (3, at("04-03"), 200, None, make_page(line("a", "cut off"))[:-1]),
        (4, at("04-03"), 503, None, line("a", "error answer")),
        (5, at("04-03"), 200, None, "{}"),
    ]
    assert import_pages(make_df(spark, PAGES_SCHEMA, pages), table) == (3, 3)
    assert values(table.read(), "query_id", "status") == [("a", "last")]
    assert values(
        table.side_log(REJECTED_PAGES).read(), "page_id", "position", "reason"
    ) == [
        (1, 1, "no_start"),
        (3, None, "malformed_page"),
        (4, None, "error_answer"),
    ]
