"""Shared fixtures, including a single Spark session for all tests.

The system and session time zones differ from UTC and from each other, and the session time zone switches to daylight
saving time within the data's date range. Code that depends on either time zone will therefore fail the tests.
"""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from querytrail.plans.common import make_temp_target
from querytrail.session import session_builder
from querytrail.tables import HistoryTable
from tests.odd_snapshot import write_edge_case_snapshot, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "Australia/Sydney"
    time.tzset()
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots(spark, tmp_path_factory) -> dict[str, Path]:
    """Return the paths of the TEST_DATA_DIR snapshot, an edge-case snapshot and an empty snapshot."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        "given": Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
        "odd": write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def target(spark):
    return make_temp_target(spark)


@pytest.fixture
def table(spark, target):
    """Return a history table that has not been created yet."""
    return HistoryTable(spark, target)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
