"""Move expired rows from the history table to its companion archive table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql.functions import col, lit

from querytrail.clock import utc
from querytrail.tables import HistoryTable

log = logging.getLogger(__name__)

MOVES_DONE = "querytrail.moves_to_archive"
MOVE_COLUMN = "archived_by"


def get_archive_table(table: HistoryTable) -> HistoryTable:
    return HistoryTable(table.spark, table.target.companion("archive"))


def archive_before(table: HistoryTable, cutoff: datetime) -> None:
    """Move rows that start before ``cutoff`` to the archive table, preserving all columns.

    The two tables cannot be committed atomically, so the archive is written first, with a move ID in ``archived_by``.
    The live table then increments its move counter in the same commit that deletes the rows. If a run fails between
    the commits, the retry reuses the move ID and replaces the rows already copied, even if more data was loaded since.
    """
    archive = get_archive_table(table)
    table.create()
    archive.create()
    move_number = int(table.properties().get(MOVES_DONE, 0)) + 1
    move_id = lit(f"{table.incarnation()}/{move_number}")
    is_expired = (col("query_start_time") < utc(cutoff)).eqNullSafe(True)
    cutoff_period = table.period_at(cutoff)
    expired_df = table.read_periods(
        {p for p in table.periods() if p and p <= cutoff_period}
    ).filter(is_expired)
    expired_df = expired_df.withColumn(MOVE_COLUMN, move_id)
    archive.widen(expired_df.schema)

    prior_attempt_df = archive.read().filter(col(MOVE_COLUMN) == move_id)
    if archive_periods := archive.periods_of(
        expired_df.unionByName(prior_attempt_df, allowMissingColumns=True)
    ):
        archived_df = archive.read_periods(archive_periods).filter(
            ~col(MOVE_COLUMN).eqNullSafe(move_id)
        )
        archive.overwrite_periods(
            archived_df.unionByName(expired_df, allowMissingColumns=True),
            archive_periods,
        )
    if source_periods := table.periods_of(expired_df):
        retained_df = table.read_periods(source_periods & {cutoff_period}).filter(
            ~is_expired
        )
        table.overwrite_periods(
            retained_df, source_periods, properties={MOVES_DONE: str(move_number)}
        )
    log.info(
        "Moved the rows of %d periods from %s to %s",
        len(source_periods),
        table.target,
        archive.target,
    )
