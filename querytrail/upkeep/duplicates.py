"""Repair duplicate and missing keys in a history table.

A merge only matches rows at or after its lower bound, so a query whose start time was corrected across that bound
is inserted twice. Tables populated by other tools may also contain rows missing an ID or start time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from querytrail.functions.fields import missing_key_reason
from querytrail.operators.latest import progress_order
from querytrail.scratch import materialize, temporary_folder
from querytrail.tables import HistoryTable

REMOVED_ROWS = "removed_rows"


def repair_duplicates(table: HistoryTable) -> DataFrame:
    """Deduplicate each query to its most advanced row, quarantining the duplicates and any rows with missing keys.

    Returns the repaired table with a ``copies`` column holding each query's original row count. Only IDs are shuffled
    to find duplicates, and only periods that lose rows are rewritten. Identical rows are distinguished by file path
    and row index. The quarantine is written first, so an interruption never loses data.
    """
    key_error = missing_key_reason(col("query_id"), col("query_start_time"))
    counts = (
        table.read()
        .filter(key_error.isNull())
        .groupBy("query_id")
        .agg(count("*").alias("copies"))
    )
    duplicate_ids = materialize(counts.filter(col("copies") > 1))

    with temporary_folder(table.spark, "repair") as folder:
        stored = _with_row_location(table.read())
        duplicates = materialize(
            stored.filter(key_error.isNull()).join(
                duplicate_ids, "query_id", "left_semi"
            ),
            folder,
        )
        sort_keys = [
            *progress_order("query_end_time", "execution_end_time"),
            "query_start_time",
            "status",
            "_address",
        ]
        to_keep = duplicates.groupBy("query_id").agg(
            max_by("_address", struct(*sort_keys)).alias("_address")
        )
        to_remove = duplicates.join(to_keep, "_address", "left_anti").unionByName(
            stored.filter(key_error.isNotNull())
        )
        removed = materialize(
            to_remove.withColumn("reason", coalesce(key_error, lit("duplicate"))),
            folder,
        )
        if periods := table.periods_of(removed):
            table.side_log(REMOVED_ROWS).put(removed.drop("_address"))
            remaining = _with_row_location(table.read_periods(periods)).join(
                removed, "_address", "left_anti"
            )
            table.overwrite_periods(remaining.drop("_address"), periods)

    return table.read().join(duplicate_ids, "query_id", "left").fillna({"copies": 1})


def _with_row_location(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_address", struct("_metadata.file_path", "_metadata.row_index")
    )
