"""Incrementally maintain a rollup by day, warehouse and status that matches a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from querytrail.clock import DAY, midnight
from querytrail.functions.fields import all_not_null, sum_or_zero
from querytrail.functions.times import floor_to, utc_day
from querytrail.operators.merge import replace_by_key
from querytrail.scratch import staged
from querytrail.tables import HistoryTable, TimeTable


def summarize(history_df: DataFrame) -> DataFrame:
    """Aggregate query count and total duration by UTC day, warehouse and status, excluding null start times."""
    return (
        history_df.filter(all_not_null("query_start_time"))
        .groupBy(
            floor_to("query_start_time", DAY).alias("day_start"),
            "warehouse_id",
            "status",
        )
        .agg(
            count("*").alias("queries"), sum_or_zero("duration").alias("total_duration")
        )
    )


class DailyRollup:
    """The summary table ``<history table>_daily``.

    A query moves to another group when its status or start time changes, so incrementing counters is not enough.
    Instead, every day affected by a batch is recomputed, which also removes groups that have become empty.
    """

    def __init__(self, history: HistoryTable) -> None:
        self.history = history
        self.summary = TimeTable(
            history.spark, history.target.companion("daily"), "day_start"
        )

    def rebuild(self) -> None:
        """Recompute the summary from the full history table."""
        summary_df = summarize(self.history.read())
        self.summary.create(summary_df.schema)
        self.summary.overwrite_periods(summary_df, self.summary.periods())

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df`` (one row per query), replacing all stored rows of each query, and update the summary.

        The summary is written first. If the run fails between the writes, the history is unchanged, so a retry
        recomputes the same days, including any that a query moved out of.
        """
        with staged(batch_df) as staged_df:
            if periods := self.history.periods_touched(staged_df, ["query_id"]):
                days = set(map(midnight, filter(None, periods)))
                day_periods = {
                    period
                    for period in self.history.periods()
                    if period and midnight(period) in days
                }
                merged_df = replace_by_key(
                    self.history.read_periods(day_periods | periods),
                    staged_df,
                    ["query_id"],
                )
                self.summary.overwrite_periods(summarize(merged_df), days)
                self.history.overwrite_periods(
                    self.history.only_periods(merged_df, periods), periods
                )

    def read(self) -> DataFrame:
        day = utc_day("day_start").alias("start_day")
        return self.summary.read().select(
            day, "warehouse_id", "status", "queries", "total_duration"
        )
