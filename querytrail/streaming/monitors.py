"""Live views over the stream of published records, each materialized as a table for dashboards.

Records can arrive days late, and late data is kept by default. Each batch rewrites only the partitions it touches.
Partitions are hourly by default; daily partitions are a better fit for large, infrequent batches.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    window,
)

from querytrail.clock import DAY, HOUR, MINUTE
from querytrail.functions.fields import has_ended, has_status, is_open, all_not_null
from querytrail.functions.times import floor_to, from_epoch_ms, shift_timestamp
from querytrail.operators.latest import PUBLICATION_ORDER
from querytrail.operators.lookup import join_lookup
from querytrail.operators.ordered import with_next_event
from querytrail.operators.records import log_out_of_range_timestamps
from querytrail.operators.resume import LOOKBACK_DAYS
from querytrail.scratch import staged
from querytrail.streaming.job import StreamJob
from querytrail.tables import Target, TimeTable

MONITORED_FIELDS = (
    "record_id",
    "seen_at",
    "query_id",
    "status",
    "warehouse_id",
    "query_end_time_ms",
)


class Monitor(StreamJob):
    """A streaming job that maintains one result table, clustered by ``time_column``."""

    time_column: str

    def __init__(
        self, spark: SparkSession, target: Target, partition_width: timedelta = HOUR
    ) -> None:
        self.table = TimeTable(spark, target, self.time_column, partition_width)

    def result(self) -> DataFrame:
        return self.table.read()

    def _around(self, periods: set[datetime], offsets: Sequence[int]) -> set[datetime]:
        return {
            period + offset * self.table.width
            for period in periods
            for offset in offsets
        }


class CompletionMonitor(Monitor):
    """Counts completed queries by end time. Duplicate records count once.

    Deduplicated completions are stored in a companion table, and each batch recomputes the windows it affects.
    If ``max_lateness`` is set, completions lagging the latest stored one by more than that are dropped,
    so old partitions are not rewritten.
    """

    # Number of periods before a completion's own period in which its windows can start.
    reach = 0

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        partition_width: timedelta = HOUR,
        max_lateness: timedelta | None = None,
    ) -> None:
        super().__init__(spark, target, partition_width)
        self.endings = TimeTable(
            spark, target.companion("endings"), "ended_at", self.table.width
        )
        self.max_lateness = max_lateness

    @abstractmethod
    def count(self, completions: DataFrame) -> DataFrame:
        """Aggregate deduplicated completions into rows for the result table."""

    def transform(self, stream: DataFrame) -> DataFrame:
        terminal_records = stream.filter(
            has_ended() & all_not_null("query_id", "query_end_time_ms")
        )
        return terminal_records.select(
            "query_id", "warehouse_id", "query_end_time_ms", "status"
        )

    def prepare(self, updates: DataFrame) -> None:
        self.endings.create(_select_completions(updates).schema)
        self.table.create(self.count(self.endings.read()).schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write counts before completions, so a replay after a failure in between sees the completions unchanged."""
        log_out_of_range_timestamps(batch)
        new_completions = self._in_time(_select_completions(batch))
        if periods := self.endings.periods_of(new_completions):
            affected_periods = self._around(periods, range(-self.reach, 1))
            completions = self.endings.read_periods(
                self._around(affected_periods, range(self.reach + 1))
            ).unionByName(new_completions)
            self.table.overwrite_periods(
                self.table.only_periods(
                    self.count(completions.distinct()), affected_periods
                ),
                affected_periods,
            )
            self.endings.overwrite_periods(
                self.endings.read_periods(periods)
                .unionByName(new_completions)
                .distinct()
            )

    def _in_time(self, completions: DataFrame) -> DataFrame:
        if self.max_lateness is None or not (periods := self.endings.periods()):
            return completions
        max_end_micros = (
            self.endings.read_periods([max(periods)])
            .agg(F.max(unix_micros("ended_at")))
            .first()[0]
        )
        return completions.filter(
            unix_micros(shift_timestamp("ended_at", self.max_lateness))
            >= max_end_micros
        )


def _select_completions(terminal_records: DataFrame) -> DataFrame:
    ended_at = from_epoch_ms("query_end_time_ms").alias("ended_at")
    return terminal_records.select(
        "query_id", "warehouse_id", ended_at, "status"
    ).filter(all_not_null("ended_at"))


class HourlyThroughput(CompletionMonitor):
    """Counts finished, failed and canceled queries per warehouse and hour."""

    time_column = "hour_start"

    def count(self, completions: DataFrame) -> DataFrame:
        status_counts = [
            count_if(has_status(status.upper())).alias(status)
            for status in ("finished", "failed", "canceled")
        ]
        return completions.groupBy(
            "warehouse_id", floor_to("ended_at", HOUR).alias("hour_start")
        ).agg(*status_counts)


class FailureAlerts(CompletionMonitor):
    """Flags high failure rates per warehouse over sliding one-hour windows. Late data can retract an alert."""

    time_column = "window_start"
    reach = 1
    min_failed = 2
    min_failed_share = 0.25

    def transform(self, stream: DataFrame) -> DataFrame:
        return super().transform(stream.filter(all_not_null("warehouse_id")))

    def count(self, completions: DataFrame) -> DataFrame:
        window_bounds = col("window.start").alias("window_start"), col(
            "window.end"
        ).alias("window_end")
        return (
            completions.groupBy(
                "warehouse_id", window("ended_at", "60 minutes", "15 minutes")
            )
            .agg(
                F.count("*").alias("ended"),
                count_if(has_status("FAILED")).alias("failed"),
            )
            .filter(
                (col("failed") >= self.min_failed)
                & (col("failed") >= self.min_failed_share * col("ended"))
            )
            .select("warehouse_id", *window_bounds, "ended", "failed")
        )


class OpenQueries(Monitor):
    """Tracks queries whose latest record is open, flagging those that were reopened or have gone stale.

    Spark's state store (RocksDB unless configured otherwise) keeps a small entry for every query. An extra sentinel
    row with a null ID holds the maximum ``last_seen`` across all batches, the reference time for measuring staleness.
    """

    time_column = "first_seen"
    silence = LOOKBACK_DAYS * DAY

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy("query_id")
            .agg(
                F.max(struct(*PUBLICATION_ORDER, "status", "warehouse_id")).alias(
                    "latest"
                ),
                F.min("seen_at").alias("first_seen"),
                F.max(has_ended()).alias("reopened"),
            )
            .withColumn("last_seen", col("latest.seen_at"))
            .select(
                "query_id",
                "latest.status",
                "latest.warehouse_id",
                "first_seen",
                "last_seen",
                "reopened",
            )
        )

    def prepare(self, updates: DataFrame) -> None:
        self.table.create(updates.schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with staged(batch, self.table.spark) as updates:
            sentinel_row = updates.unionByName(self.table.read_periods([None])).agg(
                F.max("last_seen").alias("last_seen")
            )
            upserts = updates.filter(all_not_null("query_id")).unionByName(
                sentinel_row, allowMissingColumns=True
            )
            self.table.replace_rows(
                upserts, ["query_id"], keep=is_open() | isnull("query_id")
            )

    def result(self) -> DataFrame:
        is_stale = (
            shift_timestamp("last_seen", self.silence)
            < self.table.read_periods([None]).agg(F.max("last_seen")).scalar()
        )
        return (
            self.table.read()
            .filter(all_not_null("query_id"))
            .withColumn("silent", is_stale)
        )


class QueueToEnd(Monitor):
    """Matches each queued record to its query's first completion published within the next ten minutes.

    A stream-stream join would pair every queued record of a query with every completion, and would need a watermark
    to emit unmatched rows. Instead, both record types are stored in a time-partitioned table, and each batch
    recomputes the matches for its own queries, reading only the affected and adjacent partitions.
    """

    time_column = "seen_at"
    within = 10 * MINUTE

    def transform(self, stream: DataFrame) -> DataFrame:
        queued_or_ended = stream.filter(
            isnotnull("query_id") & (has_status("QUEUED") | has_ended())
        )
        return queued_or_ended.select(
            "record_id", "query_id", "warehouse_id", "seen_at", "status"
        )

    def prepare(self, updates: DataFrame) -> None:
        self.table.create(
            updates.withColumns(
                {"ended_at": col("seen_at"), "end_status": col("status")}
            ).schema
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with staged(batch.distinct(), self.table.spark) as new_records:
            periods = self.table.periods_of(new_records)

            def get_candidate_records(predicate: Column, *offsets: int) -> DataFrame:
                stored_records = self.table.read_periods(self._around(periods, offsets))
                related_records = join_lookup(
                    stored_records,
                    new_records.select("query_id").distinct(),
                    ["query_id"],
                    "left_semi",
                )
                return (
                    related_records.select(*new_records.columns)
                    .unionByName(new_records)
                    .filter(predicate)
                )

            queued = get_candidate_records(has_status("QUEUED"), -1, 0).distinct()
            completions = get_candidate_records(has_ended(), -1, 0, 1).select(
                "query_id", *PUBLICATION_ORDER, "status"
            )
            matched = with_next_event(
                queued,
                completions,
                ["query_id"],
                "seen_at",
                self.within,
                strictly_later=False,
            )
            completion_columns = {
                "ended_at": col("next_event.seen_at"),
                "end_status": col("next_event.status"),
            }
            updates = matched.withColumns(completion_columns).drop("next_event")
            with staged(
                updates.unionByName(
                    new_records.filter(has_ended()), allowMissingColumns=True
                )
            ) as upserts:
                self.table.replace_rows(upserts, ["record_id", "seen_at"])

    def result(self) -> DataFrame:
        queued = self.table.read().filter(has_status("QUEUED"))
        return queued.drop("status").withColumnRenamed("seen_at", "queued_at")
