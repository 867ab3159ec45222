"""The load job: resume, fetch, cast and upsert, either once or continuously."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from querytrail.clock import utc, utc_now
from querytrail.folders import Folder
from querytrail.loading.settings import LoadSettings
from querytrail.operators.records import to_history_rows, with_extra_columns
from querytrail.scratch import temporary_folder
from querytrail.session import by_default
from querytrail.sources.request import FetchRequest, HistorySource, IdFilter
from querytrail.tables import HistoryTable

log = logging.getLogger(__name__)

# Records take about fifteen times as much space in memory as on disk.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


class UnknownCallerError(RuntimeError):
    """Raised when ``only_current_user`` is set but the source does not identify the caller."""


class HistoryLoader:
    """Keeps a history table up to date from a source.

    ``run`` executes the full job. Its steps can also be called individually: ``prepare``, ``next_request``, ``fetch``,
    ``table.upsert`` and ``table.compact``. The table is the only state kept between loads,
    so a job interrupted at any point can simply be restarted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: HistorySource,
        settings: LoadSettings,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        self.source = source
        self.settings = settings
        self.table = HistoryTable(spark, settings.target, settings.new_table_width)
        self._clock = clock
        self._stopped = threading.Event()

    def run(self) -> None:
        """Load once and compact in triggered mode; in continuous mode, load until ``stop`` is called."""
        self.prepare()
        if self.settings.mode == "continuous":
            self.poll(self._poll_times())
        else:
            self.load(self._clock())
            self.table.compact()

    def stop(self) -> None:
        """Stop a continuous run after the current load completes. Safe to call from any thread."""
        self._stopped.set()

    def prepare(self) -> None:
        """Create or reset the table. The caller is resolved first, so a failed lookup leaves the table unchanged."""
        if self.settings.only_current_user:
            log.info("Loading only the queries of user %d", self._user_ids[0])
        if self.settings.incremental and (
            self.settings.start_time or self.settings.end_time
        ):
            log.warning(
                "start_time and end_time are ignored, because the load is incremental"
            )
        self.table.create(replace=self.settings.reset)

    def poll(self, poll_times: Iterable[datetime]) -> None:
        """Run a load as of each of ``poll_times``, each resuming from what the previous load committed."""
        for completed_loads, now in enumerate(poll_times):
            self.table.compact_if_due(completed_loads)
            self.load(now)

    def load(self, now: datetime) -> None:
        """Fetch the records to load as of ``now`` and upsert them into the table."""
        request = self.next_request(now)
        for batch in request.in_steps(self.settings.commit_every):
            with by_default(self.table.spark, _SMALL_PARTITION_CONF), temporary_folder(
                self.table.spark, "fetch"
            ) as folder:
                changes = self.table.changes_in(
                    self.fetch(batch, folder), request.start, (batch.start, batch.end)
                )
                self.table.upsert(changes, request.start, screened=True)

    def next_request(self, now: datetime) -> FetchRequest:
        """Build the request for a load at ``now``. The resume point comes from the whole table, ignoring filters."""
        settings = self.settings
        if settings.incremental:
            start = (
                self.table.resume_point(now, settings.backfill_period)
                - settings.overlap
            )
            end = utc(now)
        else:
            start = utc(settings.start_time)
            end = utc(settings.end_time)
        if start > end:
            log.warning(
                "%s holds a start in the future, so this load finds nothing to fetch",
                settings.target,
            )
        log.info("Fetching the queries that started from %s to %s", start, end)
        return FetchRequest(
            start,
            end,
            now,
            self._user_ids,
            settings.warehouse_ids,
            settings.include_metrics,
        )

    def fetch(self, request: FetchRequest, folder: Folder | None = None) -> DataFrame:
        """Fetch the requested records in the history table's schema, including extra columns."""
        return with_extra_columns(
            to_history_rows(self.source.fetch(request, folder)),
            self.settings.extra_columns,
        )

    @cached_property
    def _user_ids(self) -> IdFilter:
        if not self.settings.only_current_user:
            return self.settings.user_ids
        if caller_id := self.source.current_user_id():
            return [caller_id]
        raise UnknownCallerError("the source gave no user id, or 0, for the caller")

    def _poll_times(self) -> Iterator[datetime]:
        while not self._stopped.is_set():
            yield self._clock()
            self._stopped.wait(self.settings.poll_interval.total_seconds())
