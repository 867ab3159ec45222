"""Test the command-line interfaces for loads, table maintenance and plans."""

import re

import pytest

from querytrail import HistoryTable, LoadSettings, cli
from querytrail.plans import __main__ as run_plan
from querytrail.upkeep import __main__ as run_upkeep
from tests.builders import history, make_published_record, records, stored, values


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        [
            "spark_catalog",
            "schema",
            "table",
            "triggered",
            "7 days",
            "--published-log",
            "log",
        ],
        [
            "spark_catalog",
            "",
            "table",
            "triggered",
            "7 days",
            "no",
            "--published-log",
            "log",
        ],
        [
            "spark_catalog",
            "schema",
            "table",
            "triggered",
            "7 days",
            "maybe",
            "--published-log",
            "log",
        ],
        ["--catalog", "spark_catalog", "--table", "table", "--published-log", "log"],
        [
            "other_catalog",
            "schema",
            "table",
            "triggered",
            "7 days",
            "no",
            "--published-log",
            "log",
        ],
        ["spark_catalog", "schema", "table", "triggered", "7 days", "no"],
        [
            "spark_catalog",
            "schema",
            "table",
            "triggered",
            "7 days",
            "no",
            "--service-url",
            "https://history.example",
        ],
    ],
)
def test_missing_or_invalid_arguments_print_usage_and_exit_1(
    arguments, capsys, monkeypatch
):
    monkeypatch.delenv(cli.SERVICE_URL_VARIABLE, raising=False)
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("usage:")


def test_omitted_settings_use_defaults():
    settings = LoadSettings.from_text(catalog="catalog", schema="schema", table="table")
    assert (settings.mode, settings.backfill_period, settings.reset) == (
        "triggered",
        "7 days",
        False,
    )


def test_load_with_named_options_logs_each_stage(spark, target, tmp_path, capsys):
    log_records = [
        make_published_record(query_id, start, user_id=user_id)
        for query_id, start, user_id in [("a", "03-02", 1), ("b", "03-02", 2)]
    ]
    records(
        spark, *log_records, make_published_record("c", "03-09", user_id=1)
    ).write.parquet(str(tmp_path / "log"))
    arguments = [
        *[
            "--catalog",
            target.catalog,
            "--schema",
            target.schema,
            "--table",
            target.table,
        ],
        *["--location", target.location, "--published-log", str(tmp_path / "log")],
        *["--start-time", "2025-03-01", "--end-time", "2025-03-03", "--user-id", "1"],
        *["--column", "loud", "upper(query_id)"],
    ]
    assert cli.main(arguments, spark) == 0
    assert values(HistoryTable(spark, target).read(), "query_id", "loud") == [
        ("a", "A")
    ]
    log_messages = re.findall(
        r"^\d{4}-\d\d-\d\d [\d:,]+ INFO (.*)", capsys.readouterr().err, re.MULTILINE
    )
    stages = [
        "Created table",
        "Fetching",
        "Added columns",
        "Wrote the first batch",
        "Compacted",
        "The load",
    ]
    assert all(
        message.startswith(stage)
        for stage, message in zip(stages, log_messages, strict=True)
    )
    assert log_messages[1].endswith(
        "from 2025-03-01 00:00:00+00:00 to 2025-03-03 00:00:00+00:00"
    )
    assert cli.main([*arguments, "--only-current-user"], spark) == 1


def test_maintenance_commands_repair_table(spark, target, tmp_path):
    rows = [
        stored("stuck", "03-01", "RUNNING"),
        stored("twice", "03-02"),
        stored("twice", "03-02"),
    ]
    table = HistoryTable.from_rows(history(spark, *rows), target)
    log_path = str(tmp_path / "log")
    records(
        spark,
        make_published_record("stuck", "03-01"),
        make_published_record("missed", "03-03"),
    ).write.parquet(log_path)
    for job, *options in [
        ["repair-duplicates"],
        ["refresh-stuck", "--published-log", log_path],
        [
            "catch-up",
            "--published-log",
            log_path,
            "--start-time",
            "2025-03-02",
            "--end-time",
            "2025-03-04",
        ],
        ["compact"],
    ]:
        run_upkeep.main(
            [job, target.catalog, target.schema, target.table, *options], spark
        )
    assert values(table.read(), "query_id", "status") == [
        (query_id, "FINISHED") for query_id in ("missed", "stuck", "twice")
    ]
    with pytest.raises(SystemExit):
        run_upkeep.main(["compact", target.catalog, target.schema, "misspelt"], spark)


def test_plan_cli_lists_plans_and_writes_results(spark, snapshots, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run_plan.main(["--help"])
    assert "peak_concurrency: Each warehouse's daily peak" in capsys.readouterr().out
    run_plan.main(
        ["resume_points", str(snapshots["odd"]), "--output", str(tmp_path / "result")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 41
