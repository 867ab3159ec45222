"""A table clustered by time: one partition per UTC day or hour, split into files that each cover one time range."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    split,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from querytrail.clock import DAY, EPOCH, HOUR, utc
from querytrail.functions.quoting import quoted_name
from querytrail.functions.times import utc_day, utc_hour
from querytrail.operators.lookup import join_lookup
from querytrail.operators.merge import replace_by_key
from querytrail.operators.ordered import preceding_rows_window
from querytrail.tables.partitioned import NULL_PARTITION, PartitionedTable
from querytrail.tables.target import Target

log = logging.getLogger(__name__)

PARTITION_WIDTHS = {"day": DAY, "hour": HOUR}
TARGET_FILE_BYTES = 128 * 2**20
TARGET_FILE_ROWS = 2_000_000

# Out-of-range timestamps, such as microseconds sent as milliseconds, go into the partitions at these bounds.
_EARLIEST = utc("1900-01-01")
_LATEST = utc("2199-12-31")

# Name prefix for folders whose files were written with disjoint time ranges.
_RANGES = "ranges"

Period = datetime | None


class TimeTable(PartitionedTable):
    """A time-partitioned table that prunes partitions on read and overwrites only the affected ones on write.

    A period is a day or an hour, identified by its start time. Daily partitions produce fewer files; hourly ones make
    frequent commits cheaper. ``width`` applies only when the table is created. Rows with a null timestamp have the
    period ``None``. Only scalars, file names and periods (bounded by the calendar) are collected to the driver.
    """

    # Range partitioning adds a sampling pass to each write, which is only worthwhile if reads cover part of a period.
    writes_in_ranges = False

    # Compaction sorts each file in a single task, so wide rows need a row limit however well they compress.
    max_sorted_rows = math.inf

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        time_column: str,
        width: timedelta = DAY,
        partition_columns: tuple[str, str] = ("day", "hour"),
    ) -> None:
        if width not in PARTITION_WIDTHS.values():
            raise ValueError(f"partitions must be a day or an hour wide, not {width}")
        super().__init__(spark, target)
        self.time_column = time_column
        day_column, hour_column = partition_columns
        self._fields = {
            DAY: StructField(day_column, DateType()),
            HOUR: StructField(hour_column, StringType()),
        }
        self._width_if_new = width
        self._width: timedelta | None = None

    @property
    def width(self) -> timedelta:
        if self._width is None and self.exists():
            partition_column = self._scan().columns[-1]
            self._width = next(
                (
                    w
                    for w, field in self._fields.items()
                    if field.name == partition_column
                ),
                None,
            )
        return self._width or self._width_if_new

    def create(self, schema: StructType, replace: bool = False) -> None:
        self._width = self._width_if_new if replace else None
        super().create(schema, replace)

    def period_at(self, timestamp: datetime) -> datetime:
        """Return the period that contains ``timestamp``."""
        return (
            EPOCH
            + (min(max(utc(timestamp), _EARLIEST), _LATEST) - EPOCH)
            // self.width
            * self.width
        )

    def periods(self) -> set[Period]:
        """Return the periods that contain rows, according to the catalog."""
        return set(map(_parse_period, self._partitions()))

    def periods_from(self, timestamp: datetime) -> set[datetime]:
        """Return the stored periods that can contain rows at or after ``timestamp``."""
        first = self.period_at(timestamp)
        return {period for period in self.periods() if period and period >= first}

    def periods_of(self, df: DataFrame) -> set[Period]:
        """Return the distinct periods of the rows in ``df``."""
        names = df.select(
            self._partition_value(col(self.time_column)).cast("string")
        ).distinct()
        return {_parse_period(name) for (name,) in names.collect()}

    def rows_per_period(self, df: DataFrame) -> Counter[Period]:
        """Count the rows of ``df`` by period."""
        counts = df.groupBy(
            self._partition_value(col(self.time_column)).cast("string")
        ).count()
        return Counter({_parse_period(name): count for name, count in counts.collect()})

    def periods_touched(
        self, batch: DataFrame, keys: Sequence[str], since: datetime | None = None
    ) -> set[Period]:
        """Return the periods a batch affects: its own, plus any from ``since`` onward that contain one of its keys.

        Only the key columns of the other periods are read, and the scan is skipped if the batch covers every period.
        The scan is limited to the batch's key range, so when IDs increase over time, file statistics
        let it skip nearly all of the older data.
        """
        stored_periods = self.periods() if since is None else self.periods_from(since)
        if not stored_periods or self.time_column in keys:
            return self.periods_of(batch)
        key = col(keys[0])
        name = self._partition_value(col(self.time_column)).cast("string")
        batch_names = collect_set(coalesce(name, lit(NULL_PARTITION)))
        names, min_key, max_key, has_null = batch.agg(
            batch_names, F.min(key), F.max(key), F.max(key.isNull())
        ).first()
        affected = set(map(_parse_period, names))
        if affected and (others := stored_periods - affected):
            in_range = key.between(min_key, max_key) | (key.isNull() & lit(has_null))
            affected |= self.periods_of(
                join_lookup(
                    self.read_periods(others).filter(in_range), batch, keys, "left_semi"
                )
            )
        return affected

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        """Read the rows of ``periods`` without listing or reading the files of other partitions."""
        return self._scan_periods(periods).drop(self._partition_field.name)

    def only_periods(self, df: DataFrame, periods: Collection[Period]) -> DataFrame:
        """Filter ``df`` to the rows that fall in ``periods``."""
        return (
            self._with_partition(df)
            .filter(self._is_one_of(periods))
            .drop(self._partition_field.name)
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive), pruning other partitions and row groups."""
        lower, upper = lit(utc(start)), lit(utc(end))
        timestamp = col(self.time_column)
        partition_column = self._partition_field.name
        in_periods = col(partition_column).between(
            self._partition_value(lower), self._partition_value(upper)
        )
        return (
            self._scan()
            .filter(in_periods & (timestamp >= lower) & (timestamp < upper))
            .drop(partition_column)
        )

    def overwrite_periods(
        self,
        df: DataFrame,
        periods: Collection[Period] = (),
        shuffle: bool = True,
        properties: Mapping[str, str] | None = None,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Overwrite the periods present in ``df`` and those listed in ``periods``. Other periods are unchanged.

        The shuffle spreads a large period over many tasks. With ``writes_in_ranges`` it partitions by time range, so
        files are clustered on write. Without the shuffle, each task writes one file per period it holds, which
        ``compact`` can recluster later. Table ``properties`` are set in the same commit.

        ``carried_over`` holds additional rows to write. They come from the table's own files, so are never shuffled.
        """
        df = self._conformed(self._with_partition(df))
        prefix = "write"
        if shuffle and self.writes_in_ranges:
            df = self._in_time_ranges(df, spark_partition_id())
            prefix = _RANGES
        elif shuffle:
            df = df.hint("rebalance", self._partition_field.name)
        if carried_over is not None:
            df = df.union(self._conformed(self._with_partition(carried_over)))
            prefix = "write"
        self._replace_partitions(
            self._sorted(df),
            map(self._name_of, periods),
            properties,
            TARGET_FILE_ROWS,
            prefix,
        )

    def replace_rows(
        self, batch: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Delete the rows whose key appears in ``batch``, then insert the rows of ``batch`` that satisfy ``keep``.

        ``batch`` is read more than once, so stage it first.
        """
        if periods := self.periods_touched(batch, keys):
            self.overwrite_periods(
                replace_by_key(self.read_periods(periods), batch, keys, keep), periods
            )

    def compact(
        self,
        file_bytes: int = TARGET_FILE_BYTES,
        file_rows: int = TARGET_FILE_ROWS,
        recheck: bool = False,
    ) -> set[Period]:
        """Rewrite and return the periods that have too many small files or files that overlap in time.

        Each file targets ``file_bytes``, or ``file_rows`` if the data compresses well enough to reach that first.
        ``max_sorted_rows`` caps ``file_rows``. A period that fits in one file is never split. Periods before the
        earliest one written since the last compaction are skipped; set ``recheck`` to include them if another tool
        has added files.
        """
        file_counts = self._unclustered(
            self._suspects(recheck), file_bytes, min(file_rows, self.max_sorted_rows)
        )
        if small_periods := [
            period for period, num_files in file_counts.items() if num_files <= 1
        ]:
            self._replace_partitions(self._sorted(self._one_task_each(small_periods)))
        if large_periods := [
            period for period, num_files in file_counts.items() if num_files > 1
        ]:
            num_files = math.ceil(sum(file_counts[period] for period in large_periods))
            df = self._in_time_ranges(
                self._scan_periods(large_periods),
                monotonically_increasing_id(),
                num_files,
            )
            self._replace_partitions(self._sorted(df))
        self._mark_unchanged()
        log.info("Compacted %s: %d periods rewritten", self.target, len(file_counts))
        return set(file_counts)

    def _suspects(self, recheck: bool) -> set[Period]:
        """Return the periods that may need compaction, based only on their file paths."""
        names = self._partitions() if recheck else self._changed_partitions()
        paths = self.read_periods(set(map(_parse_period, names))).inputFiles()
        return {
            _parse_period(partition.partition("=")[2])
            for (write_folder, partition), num_files in Counter(
                tuple(path.split("/")[-3:-1]) for path in paths
            ).items()
            if num_files
            > (2 if write_folder.startswith(_RANGES) and not recheck else 1)
        }

    def _unclustered(
        self, candidates: set[Period], file_bytes: int, file_rows: int
    ) -> dict[Period, float]:
        """Return the target file count for each of the ``candidates`` that needs compaction.

        Range partitioning can leave a small file at either end of a period, so up to two small files are allowed.
        """
        if not candidates:
            return {}
        name = col(self._partition_field.name).cast("string").alias("name")
        time_column = self.time_column
        file_stats = (
            self._scan_periods(candidates)
            .groupBy(name, "_metadata.file_path", "_metadata.file_size")
            .agg(
                F.min(time_column).alias("first"),
                F.max(time_column).alias("last"),
                F.count("*").alias("rows"),
            )
            .withColumn(
                "overlaps",
                col("first")
                < F.max("last").over(preceding_rows_window(["name"], "first", "last")),
            )
        )
        is_small = (col("file_size") < file_bytes / 8) & (col("rows") < file_rows / 2)
        target_count = greatest(
            F.sum("file_size") / file_bytes, F.sum("rows") / file_rows
        )
        file_counts = file_stats.groupBy("name").agg(
            when(F.max("overlaps") | (count_if(is_small) > 2), target_count)
        )
        return {
            _parse_period(name): num_files
            for name, num_files in file_counts.collect()
            if num_files
        }

    @property
    def _partition_field(self) -> StructField:
        return self._fields[self.width]

    def _partition_value(self, ts: Column) -> Column:
        ts = when(ts.isNotNull(), least(greatest(ts, lit(_EARLIEST)), lit(_LATEST)))
        if self.width == DAY:
            return utc_day(ts)
        return concat(
            utc_day(ts).cast("string"),
            lit("T"),
            lpad(utc_hour(ts).cast("string"), 2, "0"),
        )

    def _name_of(self, period: Period) -> str:
        return (
            period.strftime("%Y-%m-%d" if self.width == DAY else "%Y-%m-%dT%H")
            if period
            else NULL_PARTITION
        )

    def _is_one_of(self, periods: Collection[Period]) -> Column:
        column = quoted_name(self._partition_field.name)
        type_prefix = "DATE" if self.width == DAY else ""
        values = ", ".join(
            f"{type_prefix} '{self._name_of(period)}'"
            for period in sorted(filter(None, periods))
        )
        return expr(f"{column} IN ({values})" if values else "false") | (
            isnull(column) & lit(None in periods)
        )

    def _scan_periods(self, periods: Collection[Period]) -> DataFrame:
        return self._scan().filter(self._is_one_of(periods))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self._partition_field.name, self._partition_value(col(self.time_column))
        )

    def _one_task_each(self, periods: Sequence[Period]) -> DataFrame:
        """Read ``periods`` into one task each. Hash partitioning would give some tasks several periods to sort."""
        names = split(lit(",".join(map(self._name_of, periods))), ",")
        task_ids = self.spark.range(1, numPartitions=1).select(
            posexplode(names).alias("_task", "_period")
        )
        name = coalesce(
            col(self._partition_field.name).cast("string"), lit(NULL_PARTITION)
        )
        with_task_id = self._scan_periods(periods).join(
            broadcast(task_ids), name == col("_period"), "left"
        )
        return with_task_id.repartitionById(len(periods), "_task").drop(
            "_task", "_period"
        )

    def _in_time_ranges(
        self, df: DataFrame, tiebreaker: Column, num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition by time. ``tiebreaker`` spreads skewed timestamps and must be stable across task retries."""
        keys = (self.time_column, "_tie_break")
        repartitioned = df.withColumn("_tie_break", tiebreaker).repartitionByRange(
            *((num_partitions, *keys) if num_partitions else keys)
        )
        return repartitioned.drop("_tie_break")

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._partition_field.name, self.time_column)


def _parse_period(name: str | None) -> Period:
    return None if name in (None, NULL_PARTITION) else utc(name)
