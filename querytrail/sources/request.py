"""Fetch requests and the interface that query history sources implement."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, lit

from querytrail.clock import EPOCH, MICROSECOND, MILLISECOND, utc
from querytrail.folders import Folder
from querytrail.schema import RECORD_FIELDS, STRING_MAP_TYPE
from querytrail.scratch import materialize

PAGE_SIZE = 1000

IdFilter = Sequence[int] | Sequence[str] | DataFrame | None


def page_count(record_count: Column) -> Column:
    """Return the number of API pages needed for ``record_count`` records."""
    return ceil(record_count / PAGE_SIZE)


@dataclass(frozen=True)
class FetchRequest:
    """A request for queries that started between ``start`` and ``end`` (inclusive), in their state at ``as_of``.

    An ID filter is either a list or, for ID sets of any size, a single-column DataFrame. ``None`` or an empty
    list disables the filter, whereas an empty DataFrame matches nothing.
    """

    start: datetime
    end: datetime
    as_of: datetime
    user_ids: IdFilter = None
    warehouse_ids: IdFilter = None
    include_metrics: bool = True

    @property
    def first_ms(self) -> int:
        return -((EPOCH - utc(self.start)) // MILLISECOND)

    @property
    def last_ms(self) -> int:
        return (utc(self.end) - EPOCH) // MILLISECOND

    def in_steps(self, step: timedelta | None) -> Iterator[FetchRequest]:
        """Split the request into consecutive requests spanning at most ``step`` each, oldest first."""
        start = utc(self.start)
        while step and utc(self.end) - start > step:
            yield replace(self, start=start, end=start + step - MICROSECOND)
            start += step
        yield replace(self, start=start)

    def listed_ids(self) -> dict[str, list]:
        """Return the non-empty list filters, keyed by field name."""
        return {
            field: list(ids)
            for field, ids in self._filters()
            if not isinstance(ids, DataFrame) and ids
        }

    def tabled_ids(self) -> dict[str, DataFrame]:
        """Return the DataFrame filters, keyed by field name, with each column renamed to its field."""
        return {
            field: ids.toDF(field)
            for field, ids in self._filters()
            if isinstance(ids, DataFrame)
        }

    def with_stored_ids(self, folder: Folder | None) -> FetchRequest:
        """Return a copy with the ID DataFrames materialized, so Spark can broadcast them if they are small."""
        materialized_ids = {
            f"{field}s": materialize(ids.dropna().distinct(), folder)
            for field, ids in self.tabled_ids().items()
        }
        return replace(self, **materialized_ids)

    def takes_all_new_queries(self) -> bool:
        """Return whether the request covers every query that has started since ``start``."""
        return (
            utc(self.end) >= utc(self.as_of)
            and not self.listed_ids()
            and not self.tabled_ids()
        )

    def condition(self) -> Column:
        """Combine the time range and list filters into a predicate that can be pushed down to a file scan."""
        predicate = col("query_start_time_ms").between(self.first_ms, self.last_ms)
        for field, ids in self.listed_ids().items():
            predicate &= col(field).isin(ids)
        return predicate

    def matching(self, records: DataFrame) -> DataFrame:
        """Return the records that pass all filters."""
        records = records.filter(self.condition())
        for field, ids in self.tabled_ids().items():
            records = records.join(ids, field, "left_semi")
        return records

    def raw_fields(self, records: DataFrame) -> DataFrame:
        """Select the 20 raw fields, setting ``metrics`` to null unless it was requested."""
        if not self.include_metrics:
            records = records.withColumn("metrics", lit(None).cast(STRING_MAP_TYPE))
        return records.select(*RECORD_FIELDS)

    def _filters(self) -> list[tuple[str, IdFilter]]:
        return [("user_id", self.user_ids), ("warehouse_id", self.warehouse_ids)]


class HistorySource(Protocol):
    """A source of query history that a load can poll."""

    def fetch(self, request: FetchRequest, folder: Folder | None = None) -> DataFrame:
        """Fetch the requested records, one per query_id. Files backing the result may be written to ``folder``."""

    def current_user_id(self) -> int | None:
        """Return the ID of the account used to access the source, if known."""
