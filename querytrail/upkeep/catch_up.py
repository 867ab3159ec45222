"""Backfill late-arriving queries and updates that incremental loads missed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import col

from querytrail.audits.stored import reconcile
from querytrail.clock import utc
from querytrail.operators.records import to_history_rows
from querytrail.sources.published import PublishedLog
from querytrail.tables import HistoryTable


def catch_up(
    table: HistoryTable,
    source: PublishedLog,
    start: datetime,
    end: datetime,
    now: datetime,
) -> None:
    """Reconcile the range from ``start`` to ``end`` and upsert the queries that are missing or stale as of ``now``.

    Unlike reloading the range, this reads full records only for those queries and rewrites only their periods.
    """
    findings = reconcile(
        table.read(), source.records.filter(col("seen_at") <= utc(now)), start, end
    )
    ids_to_fetch = findings.filter(col("finding").isin("missing", "stale")).select(
        "query_id"
    )
    table.upsert_anywhere(to_history_rows(source.fetch_queries(ids_to_fetch, now)))
