"""Import existing JSON data: export files and recorded pages.

Nothing is dropped silently. Rejected records are written, with their raw text and rejection reason, to a quarantine
table alongside the history table.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from querytrail.operators.latest import greatest_per_query
from querytrail.operators.records import log_out_of_range_timestamps, to_history_rows
from querytrail.scratch import staged
from querytrail.sources.json_records import (
    accepted,
    parse_records,
    rejected,
    clear_accepted_json,
)
from querytrail.sources.pages import get_latest_fetched, parse_page_records
from querytrail.tables import BatchLog, HistoryTable

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"
REJECTED_PAGES = "rejected_pages"


class ImportCounts(NamedTuple):
    """Accepted and rejected record counts for an import. They sum to the total input count."""

    accepted: int
    rejected: int


def parse_lines(lines: DataFrame) -> DataFrame:
    return clear_accepted_json(parse_records(lines, "line_text"), "line_text")


def quarantine_invalid_lines(lines: DataFrame, quarantine: BatchLog) -> None:
    """Write the lines that an import would reject to ``quarantine``, without loading any records."""
    quarantine.put(rejected(parse_lines(lines)))


def import_lines(lines: DataFrame, table: HistoryTable) -> ImportCounts:
    """Upsert export lines, keeping each query's last accepted line by arrival order, even if its state is older."""
    table.create()
    with staged(parse_lines(lines)) as parsed:
        latest = greatest_per_query(accepted(parsed, "line_id"), ["line_id"]).drop(
            "line_id"
        )
        return _upsert_and_quarantine(
            parsed, latest, table, table.side_log(REJECTED_LINES)
        )


def import_pages(pages: DataFrame, table: HistoryTable) -> ImportCounts:
    """Upsert each query's last fetched record from recorded pages. An invalid record does not invalidate its page."""
    table.create()
    with staged(parse_page_records(pages)) as parsed:
        return _upsert_and_quarantine(
            parsed, get_latest_fetched(parsed), table, table.side_log(REJECTED_PAGES)
        )


def _upsert_and_quarantine(
    parsed: DataFrame, latest: DataFrame, table: HistoryTable, quarantine: BatchLog
) -> ImportCounts:
    quarantine.put(rejected(parsed))
    log_out_of_range_timestamps(accepted(parsed))
    table.upsert_anywhere(to_history_rows(latest))
    counts = ImportCounts(
        *parsed.agg(count_if(isnull("reason")), count("reason")).collect()[0]
    )
    log.info(
        "Accepted %d and rejected %d; the rejects are in %s", *counts, quarantine.target
    )
    return counts
