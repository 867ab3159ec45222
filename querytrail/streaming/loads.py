"""Streaming upserts into the history table.

These jobs set no watermark, because it would drop the late-arriving terminal states that the table needs.
Instead, each stored row carries its source version and is only replaced by a higher version.
Each batch rewrites the partitions it touches, so use an hourly partitioned table with these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from querytrail.functions.fields import missing_key_reason, all_not_null
from querytrail.loading.imports import REJECTED_LINES, parse_lines
from querytrail.operators.latest import (
    PUBLICATION_ORDER,
    greatest_per_query,
    get_latest_published,
)
from querytrail.operators.records import (
    has_out_of_range_timestamp,
    log_out_of_range_timestamps,
    to_history_rows,
)
from querytrail.scratch import staged
from querytrail.sources.exports import with_line_ids
from querytrail.sources.json_records import accepted, rejected
from querytrail.streaming.job import StreamJob
from querytrail.tables import HistoryTable


class RecordStreamLoad(StreamJob):
    """Upserts the latest published record per query. Records missing a query ID or start time are quarantined."""

    def __init__(self, table: HistoryTable) -> None:
        self.table = table
        self.quarantine = table.side_log("rejected_records")

    def prepare(self, updates: DataFrame) -> None:
        self.table.create()
        self.table.widen(to_history_rows(updates).schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.compact_if_due(batch_id)
        reason = missing_key_reason(col("query_id"), col("query_start_time_ms"))
        # Filters are not pushed down to a micro-batch's source, so every use of the batch is a full scan.
        with staged(
            batch.filter(reason.isNotNull() | has_out_of_range_timestamp(batch))
        ) as invalid_records:
            self.quarantine.put(
                invalid_records.withColumn("reason", reason).filter(
                    all_not_null("reason")
                ),
                batch_id,
            )
            log_out_of_range_timestamps(invalid_records)
        self.table.upsert_anywhere(
            to_history_rows(get_latest_published(batch.filter(reason.isNull()))),
            PUBLICATION_ORDER,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ExportStreamLoad(StreamJob):
    """Upserts the last-arriving export line per query as files land, and records the files in a ledger."""

    def __init__(self, table: HistoryTable) -> None:
        self.table = table
        self.quarantine = table.side_log(REJECTED_LINES)
        self.ledger = table.side_log("files")

    def prepare(self, updates: DataFrame) -> None:
        self.table.create()
        self.table.widen(updates.select("file_name").schema)
        self.ledger.create(
            _count_records_by_file(updates.withColumn("reason", lit(""))).schema
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.compact_if_due(batch_id)
        with staged(parse_lines(with_line_ids(batch))) as parsed:
            self.quarantine.put(rejected(parsed), batch_id)
            log_out_of_range_timestamps(accepted(parsed))
            latest_records = greatest_per_query(
                accepted(parsed, "line_id", "file_name"), ["line_id"]
            )
            self.table.upsert_anywhere(to_history_rows(latest_records), ["line_id"])
            self.ledger.put(_count_records_by_file(parsed), batch_id)

    def result(self) -> DataFrame:
        """Return each file's accepted and rejected line counts and its row count in the table (``current_rows``)."""
        file_stats = self.ledger.read().groupBy("file_name")
        file_stats = file_stats.agg(
            F.max("landed_at").alias("landed_at"),
            *[F.sum(name).alias(name) for name in ("accepted", "rejected")],
        )
        row_counts = (
            self.table.read().groupBy("file_name").agg(count("*").alias("current_rows"))
        )
        return file_stats.join(row_counts, "file_name", "left").fillna(
            {"current_rows": 0}
        )


def _count_records_by_file(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        count_if(isnull("reason")).alias("accepted"),
        count("reason").alias("rejected"),
    )
