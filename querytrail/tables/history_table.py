"""The history table: one row per query, clustered by start time."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from querytrail.clock import DAY, EPOCH, MICROSECOND, utc
from querytrail.folders import Folder
from querytrail.functions.fields import missing_key_reason, all_not_null
from querytrail.functions.quoting import quoted_name
from querytrail.operators.latest import greatest_per_query, progress_order
from querytrail.operators.merge import (
    merge_anywhere,
    merge_lower_bound,
    merge_history,
    drop_unchanged_rows,
)
from querytrail.operators.resume import DEFAULT_BACKFILL, lookback_start, resume_at
from querytrail.schema import HISTORY_SCHEMA
from querytrail.scratch import materialize, staged, temporary_folder
from querytrail.tables.batch_log import BatchLog
from querytrail.tables.partitioned import NULL_PARTITION
from querytrail.tables.target import Target
from querytrail.tables.time_table import Period, TimeTable

log = logging.getLogger(__name__)

LOADS_PER_COMPACTION = 8
REJECTED_ROWS = "rejected_rows"

# Maximum number of 8-byte ID hashes to broadcast. If more hashes match, the merge falls back to joining full rows.
MAX_BROADCAST_IDS = 1_000_000

# A period is copied without reclustering if it is large enough to justify an extra file and much larger than its delta.
_MATERIALIZE_MIN_ROWS = 1000
_MATERIALIZE_MIN_RATIO = 8

# Hourly partitions above this size are range-partitioned by time instead of being sorted in a single task.
_CROWDED_FROM_BYTES = 8 * 2**20
_CROWDED_FROM_ROWS = 50_000

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class HistoryTable(TimeTable):
    """The 20 history columns plus any added by loads, partitioned by ``query_start_date`` or ``query_start_hour``."""

    writes_in_ranges = True
    max_sorted_rows = 500_000

    def __init__(
        self, spark: SparkSession, target: Target, width: timedelta = DAY
    ) -> None:
        super().__init__(
            spark,
            target,
            "query_start_time",
            width,
            ("query_start_date", "query_start_hour"),
        )

    @classmethod
    def from_rows(
        cls, df: DataFrame, target: Target, width: timedelta = DAY, shuffle: bool = True
    ) -> HistoryTable:
        """Create a table from existing history data, importing all rows and columns unchanged.

        ``shuffle`` can be disabled if the rows are already roughly ordered by time.
        """
        table = cls(df.sparkSession, target, width)
        table.create()
        if table.periods():
            raise ValueError(f"{target} already holds rows")
        table.widen(df.schema)
        table.overwrite_periods(df, shuffle=shuffle)
        return table

    def create(
        self, schema: StructType = HISTORY_SCHEMA, replace: bool = False
    ) -> None:
        super().create(schema, replace)

    def side_log(self, suffix: str) -> BatchLog:
        """Return a companion log table, such as the quarantine for one type of input."""
        return BatchLog(self.spark, self.target.companion(suffix))

    def resume_point(
        self, now: datetime, backfill_period: str = DEFAULT_BACKFILL
    ) -> datetime:
        """Return the start time of the next incremental load.

        Reads only two columns from the lookback window, or from the latest period if that window is empty.
        """
        recent_periods = (
            self.periods_from(lookback_start(now))
            or sorted(self.periods() - {None})[-1:]
        )
        micros = (
            self.read_periods(recent_periods)
            .agg(unix_micros(resume_at(now, backfill_period)))
            .collect()[0][0]
        )
        return EPOCH + min(micros * MICROSECOND, utc(datetime.max) - EPOCH)

    def changes_in(
        self, batch: DataFrame, start_time: datetime, covers: tuple[datetime, datetime]
    ) -> DataFrame:
        """Return the batch without the rows that ``upsert(batch, start_time)`` would rewrite unchanged.

        A load starts from the oldest open query, so most fetched rows are already stored. Dropping them keeps the
        merge small and avoids rewriting unchanged periods. ``covers`` is the batch's range of start times. A stored
        row outside that range cannot equal a batch row, so only its ID is read.
        """
        self.widen(batch.schema)
        periods = self.periods_from(merge_lower_bound(start_time))
        if not periods:
            return batch
        first, last = map(self.period_at, covers)
        covered = {period for period in periods if first <= period <= last}
        other_ids = self.read_periods(periods - covered).select("query_id")
        return drop_unchanged_rows(
            batch,
            self.read_periods(covered).unionByName(other_ids, allowMissingColumns=True),
        )

    def upsert(
        self, batch: DataFrame, start_time: datetime, screened: bool = False
    ) -> None:
        """Upsert the batch of a load that began at ``start_time``, using ``merge_history``.

        Rows missing an ID or start time are quarantined, and each query is deduplicated to its most advanced state.
        Set ``screened`` to skip both steps for a batch that is already validated, such as one from a source.
        """
        since = merge_lower_bound(start_time)
        merge = partial(merge_history, start_time=start_time)
        self._apply(
            batch if screened else self._screen(batch),
            partial(self._merge_whole, merge),
            since,
        )

    def upsert_anywhere(self, batch: DataFrame, version: Sequence[str] = ()) -> None:
        """Upsert a validated, deduplicated batch whose rows may belong to any period, using ``merge_anywhere``.

        Small changes to a large period go into an extra file until ``compact`` reclusters the period.
        """
        self._apply(
            batch,
            partial(self._merge_scattered, partial(merge_anywhere, version=version)),
            since=None,
        )

    def compact_if_due(self, completed_loads: int) -> None:
        """Compact before every eighth load of a continuous run."""
        if (completed_loads + 1) % LOADS_PER_COMPACTION == 0:
            self.compact()

    def _screen(self, batch: DataFrame) -> DataFrame:
        reason = missing_key_reason(col("query_id"), col("query_start_time"))
        if not (rejected := batch.filter(reason.isNotNull())).isEmpty():
            self.side_log(REJECTED_ROWS).put(rejected.withColumn("reason", reason))
        valid = batch.filter(reason.isNull()).unionByName(
            self.read_periods([]), allowMissingColumns=True
        )
        sort_keys = [
            *progress_order("query_end_time", "execution_end_time"),
            to_json(struct("*")),
        ]
        return greatest_per_query(valid, sort_keys).select(
            *map(quoted_name, batch.columns)
        )

    def _apply(
        self, batch: DataFrame, rewrite: Callable[..., None], since: datetime | None
    ) -> None:
        """Add the batch's new columns to the table and rewrite only the affected periods.

        The batch is read both to find those periods and to merge, so it is staged to keep the reads consistent.
        """
        self.widen(batch.schema)
        if not self.periods():
            self.overwrite_periods(batch)
            log.info("Wrote the first batch to %s", self.target)
            return
        with staged(batch) as staged_batch:
            if periods := self.periods_touched(staged_batch, ["query_id"], since):
                rewrite(staged_batch, periods)
        log.info(
            "Merged a batch into %s: %d periods rewritten", self.target, len(periods)
        )

    def _merge_whole(
        self, merge: Merge, batch: DataFrame, periods: set[Period]
    ) -> None:
        stored = self.read_periods(periods)
        is_oversized = (
            self.width != DAY
            and _max_folder_bytes(stored) + _max_folder_bytes(batch)
            > _CROWDED_FROM_BYTES
        )
        self._write_merged(
            merge(stored, batch).drop("merge_action"), periods, crowded=is_oversized
        )

    def _merge_scattered(
        self, merge: Merge, batch: DataFrame, periods: set[Period]
    ) -> None:
        """Merge while keeping the full-row shuffle proportional to the batch, even if late rows affect every period.

        Only rows whose ID hash appears on both sides can match, so only those are merged. The rest pass through.
        """
        with temporary_folder(self.spark, "merge") as folder:
            id_counts = materialize(self._tally_ids(periods, batch), folder)
            totals = (
                id_counts.groupBy("name")
                .agg(F.sum("count"), F.count("_id_hash"))
                .collect()
            )
            if sum(hash_count for _, _, hash_count in totals) > MAX_BROADCAST_IDS:
                self._merge_whole(merge, batch, periods)
                return
            shared_hashes = broadcast(
                id_counts.filter(all_not_null("_id_hash")).select("_id_hash")
            )

            def join_on_hash(how: str, df: DataFrame) -> DataFrame:
                return df.join(shared_hashes, _id_hash() == col("_id_hash"), how)

            filter_matched = partial(join_on_hash, "left_semi")
            filter_unmatched = partial(join_on_hash, "left_anti")
            matched_names = {name for name, _, hash_count in totals if hash_count}
            candidates = self.read_periods(
                {period for period in periods if self._name_of(period) in matched_names}
            )
            merged = merge(
                *_materialize_merge_inputs(
                    filter_matched(candidates), filter_matched(batch), folder
                )
            )
            changes = merged.drop("merge_action").unionByName(
                filter_unmatched(batch), allowMissingColumns=True
            )
            stored_counts = {name: count for name, count, _ in totals}
            batch_counts = self.rows_per_period(batch)
            copied_periods = {
                period
                for period in periods
                if stored_counts.get(self._name_of(period), 0)
                >= max(
                    _MATERIALIZE_MIN_ROWS, _MATERIALIZE_MIN_RATIO * batch_counts[period]
                )
            }
            to_cluster = changes.unionByName(
                filter_unmatched(self.read_periods(periods - copied_periods))
            )
            carried_over = (
                filter_unmatched(self.read_periods(copied_periods))
                if copied_periods
                else None
            )
            shuffle_counts = batch_counts + Counter(
                {
                    period: stored_counts.get(self._name_of(period), 0)
                    for period in periods - copied_periods
                }
            )
            self._write_merged(
                to_cluster,
                periods,
                carried_over,
                crowded=max(shuffle_counts.values()) > _CROWDED_FROM_ROWS,
            )

    def _write_merged(
        self,
        df: DataFrame,
        periods: set[Period],
        carried_over: DataFrame | None = None,
        crowded: bool = False,
    ) -> None:
        """Commit a merge result. Range partitioning by time evaluates the merge twice, first to sample it.

        That is worthwhile for daily partitions and oversized (``crowded``) hourly ones. Otherwise rows are rebalanced
        by hour. Adaptive query execution splits any hour that is still too large for one task, and that hour's files
        overlap in time until the next compaction.
        """
        use_range_partitioning = self.width == DAY or crowded
        if not use_range_partitioning:
            df = self._with_partition(df).hint("rebalance", self._partition_field.name)
        self.overwrite_periods(
            df, periods, shuffle=use_range_partitioning, carried_over=carried_over
        )

    def _tally_ids(self, periods: set[Period], batch: DataFrame) -> DataFrame:
        """Count stored rows by period ``name`` and ``_id_hash``, which is null for hashes not in the batch.

        A single pass over the IDs gives both the size of each period and the candidate rows for the merge.
        """
        name = coalesce(
            col(self._partition_field.name).cast("string"), lit(NULL_PARTITION)
        )
        stored = self._scan_periods(periods).select(
            name.alias("name"), _id_hash().alias("key")
        )
        batch_hashes = batch.filter(all_not_null("query_id")).select(
            _id_hash().alias("_id_hash")
        )
        return (
            stored.join(batch_hashes, col("key") == col("_id_hash"), "left")
            .groupBy("name", "_id_hash")
            .count()
        )


def _id_hash() -> Column:
    return xxhash64(col("query_id").cast("string"))


def _max_folder_bytes(df: DataFrame) -> int:
    """Return the largest total size of ``df``'s input files in one folder (e.g. a partition), without opening them."""
    sizes: Counter[str] = Counter()
    for file in df.inputFiles():
        fs, path = Folder(df.sparkSession, unquote(file)).hadoop()
        sizes[file.rpartition("/")[0]] += fs.getFileStatus(path).getLen()
    return max(sizes.values(), default=0)


def _materialize_merge_inputs(
    stored: DataFrame, batch: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Materialize both sides of a merge to avoid scanning their sources repeatedly."""
    combined = stored.withColumn("_stored", lit(True)).unionByName(
        batch, allowMissingColumns=True
    )
    combined = materialize(combined.hint("rebalance", "query_id"), folder)
    is_stored = all_not_null("_stored")
    return combined.filter(is_stored).drop("_stored"), combined.filter(
        ~is_stored
    ).select(*map(quoted_name, batch.columns))
