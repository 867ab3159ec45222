"""Load settings, validated on construction so that invalid values fail before anything is written."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from querytrail.clock import DAY, HOUR, parse_period, utc
from querytrail.operators.records import ExtraColumns
from querytrail.operators.resume import DEFAULT_BACKFILL
from querytrail.sources.request import IdFilter
from querytrail.tables import Target

MODES = ("triggered", "continuous")
RESET_VALUES = {"yes": True, "no": False}


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load job.

    Attributes:
        target: The history table. Created if it does not exist.
        mode: ``triggered`` loads once and compacts; ``continuous`` loads repeatedly until stopped.
        reset: Replace the table with an empty one before the first load.
        incremental: Derive the time range from the table and the clock, not from ``start_time`` and ``end_time``.
        backfill_period: How far before today's UTC midnight an incremental load of an empty table begins.
        overlap: How far before its resume point an incremental load begins, to catch late-arriving queries.
        start_time, end_time: Inclusive bounds on query start time for a non-incremental load.
        commit_every: Load a long range in batches of this duration, oldest first. Each batch is a smaller job and
            a resume point. Recommended for large backfills.
        user_ids, warehouse_ids: Ids to filter on, as a list or a single-column DataFrame.
        only_current_user: Load only the queries of the account that accesses the source. Overrides ``user_ids``.
        include_metrics: If false, ``metrics`` is neither fetched nor retained in the rows that the load writes.
        extra_columns: Names and SQL expressions, applied in order to the typed records. New names extend the schema.
        poll_interval: The delay between loads in continuous mode.
        partition_width: Partition granularity (day or hour) for a table that the load creates. A commit rewrites every
            partition with a changed row, so the default is an hour in continuous mode and a day otherwise.
    """

    target: Target
    mode: str = "triggered"
    reset: bool = False
    incremental: bool = True
    backfill_period: str = DEFAULT_BACKFILL
    overlap: timedelta = timedelta(0)
    start_time: datetime | None = None
    end_time: datetime | None = None
    commit_every: timedelta | None = None
    user_ids: IdFilter = None
    warehouse_ids: IdFilter = None
    only_current_user: bool = False
    include_metrics: bool = True
    extra_columns: ExtraColumns = ()
    poll_interval: timedelta = timedelta(seconds=30)
    partition_width: timedelta | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"the mode must be {' or '.join(MODES)}, not {self.mode!r}"
            )
        if not isinstance(self.reset, bool):
            raise ValueError(
                f"reset must be True or False, not {self.reset!r}; from_text reads 'yes' and 'no'"
            )
        if min(
            self.overlap, self.poll_interval, self.commit_every or timedelta(0)
        ) < timedelta(0):
            raise ValueError(
                "overlap, poll_interval and commit_every must not be negative"
            )
        if self.incremental:
            parse_period(self.backfill_period)
        elif self.start_time is None or self.end_time is None:
            raise ValueError(
                "a load that is not incremental needs both start_time and end_time"
            )
        elif utc(self.start_time) > utc(self.end_time):
            raise ValueError("start_time is after end_time")

    @property
    def new_table_width(self) -> timedelta:
        return self.partition_width or (HOUR if self.mode == "continuous" else DAY)

    @classmethod
    def from_text(
        cls,
        catalog: str,
        schema: str,
        table: str,
        mode: str = "triggered",
        backfill_period: str = DEFAULT_BACKFILL,
        reset: str = "no",
        location: str | None = None,
        **kwargs: object,
    ) -> LoadSettings:
        """Build settings from the six string parameters supplied by a command line, scheduler or notebook form."""
        if reset not in RESET_VALUES:
            raise ValueError(
                f"reset must be {' or '.join(RESET_VALUES)}, not {reset!r}"
            )
        target = Target(catalog, schema, table, location)
        return cls(
            target,
            mode=mode,
            backfill_period=backfill_period,
            reset=RESET_VALUES[reset],
            **kwargs,
        )
