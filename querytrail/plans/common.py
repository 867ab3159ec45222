"""Shared plan utilities: snapshot dates, temporary tables and reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import uuid
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from querytrail.clock import DAY, utc
from querytrail.functions.fields import metric_text
from querytrail.schema import HISTORY_COLUMNS, MAP_FIELDS
from querytrail.scratch import create_scratch_folder
from querytrail.sources.snapshot import Snapshot
from querytrail.tables import HistoryTable, Target

# The plans run as of NOW, on a history table whose last load was at LAST_LOAD, and report on one month.
NOW = utc("2025-04-04 12:00")
LAST_LOAD = utc("2025-04-02 12:00")
MONTH_START = utc("2025-03-01")
MONTH_END = utc("2025-04-01")

MAIN_COLUMNS = (
    "query_id",
    "status",
    "query_start_time",
    "query_end_time",
    "user_id",
    "warehouse_id",
    "duration",
)
SCALAR_COLUMNS = tuple(name for name in HISTORY_COLUMNS if name not in MAP_FIELDS)


def make_temp_target(spark: SparkSession, table_name: str = "query_history") -> Target:
    """Return a target table in a schema that does not exist yet. Its files persist until the application exits."""
    schema = f"querytrail_{uuid.uuid4().hex}"
    return Target(
        "spark_catalog",
        schema,
        table_name,
        location=create_scratch_folder(spark, "schema").path,
    )


def new_history_table(
    spark: SparkSession, partition_width: timedelta = DAY
) -> HistoryTable:
    """Return a handle to a temporary history table without creating the table."""
    return HistoryTable(spark, make_temp_target(spark), partition_width)


def copy_history_table(
    snapshot: Snapshot, partition_width: timedelta = DAY
) -> HistoryTable:
    """Copy the snapshot's history to a temporary table that a job can modify."""
    return HistoryTable.from_rows(
        snapshot.history_with_extra_columns,
        make_temp_target(snapshot.spark),
        partition_width,
    )


def with_map_entries(df: DataFrame) -> DataFrame:
    """Extract one entry from each map into a column, for plans that need a flat result."""
    return df.withColumns(
        {
            "read_bytes": metric_text("read_bytes"),
            "channel_name": col("channel_used")["name"],
        }
    )


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans by name. Plans are the public functions of the ``querytrail.plans`` subpackages."""
    packages = [
        info.name
        for info in pkgutil.iter_modules([str(Path(__file__).parent)])
        if info.ispkg
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"querytrail.plans.{package}")
            for package in packages
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(plans_dir: Path = Path(__file__).parent) -> dict[str, str]:
    """Load the DuckDB reference queries by plan name. They read from views named after the snapshot's tables."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(plans_dir.glob("*/*.sql"))
    }
