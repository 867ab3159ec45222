"""A Parquet table whose partitions are replaced without overwriting files.

Spark's built-in partition overwrite deletes the old files before moving the new ones in, so a crash in between
loses data. Here new rows are written to a new folder first, and ``ALTER TABLE ... SET LOCATION`` then points the
partitions at it. A table property records that folder while the partitions are being switched:

* a run interrupted during the write leaves only orphan files that the table never references;
* a run interrupted during the switch is completed by the next ``create()``.

A table supports one writer at a time. There is no lock, but a write fails if it detects that another was committed
while it ran. Readers do not need this library: the table is a plain catalog table.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from querytrail.folders import Folder
from querytrail.functions.quoting import (
    schema_to_ddl,
    quoted_name,
    quote_string_literal,
)
from querytrail.session import PARQUET_TIMESTAMP_SETTINGS, by_default
from querytrail.tables.target import Target

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LAST_WRITE = "querytrail.last_write"
PENDING_SWITCH = "querytrail.pending_switch"
UNCHANGED_BEFORE = "querytrail.unchanged_before"
READER_GRACE_SECONDS = 3600

_MAX_NAME_SENTINEL = "~"


def _parse_partition_value(partition_name: str) -> str:
    return partition_name.partition("=")[2]


class _WrittenFolderTracker:
    """Tracks the folders written by this run and deletes superseded ones so a continuous run does not fill the disk.

    A folder is deleted only after all of its partitions have been unreferenced for the reader grace period.
    """

    def __init__(self) -> None:
        self._in_use: dict[str, Folder] = {}
        self._superseded: deque[tuple[float, Folder]] = deque()

    def record(self, folder: Folder, written: set[str], emptied: set[str]) -> None:
        now = time.monotonic()
        tracked_folders = {folder, *self._in_use.values()}
        retained = {
            value: location
            for value, location in self._in_use.items()
            if value not in emptied
        }
        self._in_use = retained | dict.fromkeys(written, folder)
        self._superseded.extend(
            (now, unused) for unused in tracked_folders - set(self._in_use.values())
        )
        while self._superseded and now - self._superseded[0][0] >= READER_GRACE_SECONDS:
            self._delete(self._superseded.popleft()[1])

    def delete_superseded(self) -> None:
        while self._superseded:
            self._delete(self._superseded.popleft()[1])
        for folder in set(self._in_use.values()):
            for partition in folder.subfolders():
                if self._in_use.get(_parse_partition_value(partition.name)) != folder:
                    self._delete(partition)

    @staticmethod
    def _delete(folder: Folder) -> None:
        fs, path = folder.hadoop()
        fs.delete(path, True)


class PartitionedTable:
    """An external Parquet table with one partition column. Partitions are identified by their string values.

    ``before_commit`` is an optional hook called with the rows of each write before they become visible to readers.
    If it raises, the write is aborted and the table is left unchanged.
    """

    _partition_field: StructField

    def __init__(self, spark: SparkSession, target: Target) -> None:
        self.spark = spark
        self.target = target
        self.before_commit: Callable[[DataFrame], None] | None = None
        self._own_writes = _WrittenFolderTracker()

    def exists(self) -> bool:
        self.target.check_catalog()
        return self.spark.catalog.tableExists(self.target.sql)

    def create(self, schema: StructType, replace: bool = False) -> None:
        """Create the table and its catalog schema if they are missing, and complete any interrupted write.

        With ``replace``, an existing table is dropped and recreated empty. Its files are not deleted.
        """
        if self.exists() and not replace:
            if self._partition_field.name not in self._scan().columns:
                raise ValueError(
                    f"{self.target} exists but is not partitioned by {self._partition_field.name}"
                )
            if pending := self.properties().get(PENDING_SWITCH):
                log.warning(
                    "Completing a write to %s that an earlier run left unfinished",
                    self.target,
                )
                self._switch(**json.loads(pending))
            return
        schema_location = (
            f"LOCATION {quote_string_literal(self.target.location)}"
            if self.target.location
            else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.target.schema_sql} {schema_location}"
        )
        schema_folder = Folder(
            self.spark,
            unquote(self.spark.catalog.getDatabase(self.target.schema_sql).locationUri),
        )
        folder = schema_folder / f"{self.target.table}-{uuid.uuid4().hex}"
        folder.create()
        columns_ddl = schema_to_ddl(StructType([*schema.fields, self._partition_field]))
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.target.sql}")
        self.spark.sql(
            f"CREATE TABLE {self.target.sql} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({quoted_name(self._partition_field.name)}) LOCATION {quote_string_literal(folder.path)}"
        )
        log.info("Created table %s", self.target)

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self._scan().drop(self._partition_field.name)

    def widen(self, schema: StructType) -> None:
        """Add any new columns in ``schema`` to the table. No files are rewritten; existing rows read them as null."""
        existing = {name.lower() for name in self._scan().columns}
        added = StructType(
            [
                StructField(col.name, col.dataType)
                for col in schema
                if col.name.lower() not in existing
            ]
        )
        if added.fields:
            self._alter(f"ADD COLUMNS ({schema_to_ddl(added)})")
            log.info("Added columns to %s: %s", self.target, ", ".join(added.names))

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.target.sql}").collect())

    def incarnation(self) -> str:
        """Return an identifier that is stable until the table is replaced."""
        return self._location().name

    def delete_own_superseded_files(self) -> None:
        """Delete the files that this run wrote and later superseded, ignoring the reader grace period."""
        self._own_writes.delete_superseded()

    def superseded_folders(self) -> list[str]:
        """List the table's folders that no partition references, so they can be cleaned up externally.

        Call this only when no write is in progress, because an uncommitted write's folder is also unreferenced.
        """
        self._settled_properties()
        prefix = f"{self._partition_field.name}="
        stored_paths = [
            partition.path
            for folder in self._location().subfolders()
            for partition in (
                [folder]
                if folder.name.startswith(prefix)
                else folder.subfolders() or [folder]
            )
        ]
        return sorted(
            set(stored_paths)
            - {self._folder_of(value).path for value in self._partitions()}
        )

    def _scan(self) -> DataFrame:
        return self.spark.table(self.target.sql)

    def _partitions(self) -> list[str]:
        return [
            _parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.target.sql}").collect()
        ]

    def _changed_partitions(self) -> list[str]:
        """List the partitions whose names sort at or after the lowest one written since ``_mark_unchanged``."""
        first_changed = self.properties().get(UNCHANGED_BEFORE, "")
        return [name for name in self._partitions() if name >= first_changed]

    def _mark_unchanged(self) -> None:
        self._set_properties({UNCHANGED_BEFORE: _MAX_NAME_SENTINEL})

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's column order and types, matching by name. Missing columns become null."""
        schema = self._scan().schema
        if unknown := {name.lower() for name in df.columns} - {
            name.lower() for name in schema.names
        }:
            raise ValueError(f"{self.target} has no columns named {sorted(unknown)}")
        return df.to(schema)

    def _replace_partitions(
        self,
        df: DataFrame,
        drop_unless_written: Iterable[str] = (),
        properties: Mapping[str, str] | None = None,
        rows_per_file: int = 0,
        folder_prefix: str = "write",
    ) -> None:
        """Overwrite the partitions in ``df`` and drop the other listed ones. ``df`` must match the table schema."""
        expected_last_write = self._settled_properties().get(LAST_WRITE)
        folder = self._location() / f"{folder_prefix}-{uuid.uuid4().hex}"
        with by_default(df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            writer = df.write.option("maxRecordsPerFile", rows_per_file)
            writer.partitionBy(self._partition_field.name).parquet(folder.path)
        if self.before_commit:
            self.before_commit(self.spark.read.schema(df.schema).parquet(folder.path))
        current_props = self._settled_properties()
        if current_props.get(LAST_WRITE) != expected_last_write:
            raise RuntimeError(
                f"{self.target} was changed by another writer during this write"
            )

        written = {
            _parse_partition_value(partition.name) for partition in folder.subfolders()
        }
        emptied = set(drop_unless_written) - written
        pending = {"path": folder.path, "emptied": sorted(emptied)}
        first_changed = min({current_props.get(UNCHANGED_BEFORE, ""), *written})
        commit_props = {
            LAST_WRITE: folder.name,
            PENDING_SWITCH: json.dumps(pending),
            UNCHANGED_BEFORE: first_changed,
        }
        self._set_properties(commit_props | dict(properties or {}))
        self._switch(**pending)
        self._own_writes.record(folder, written, emptied)

    def _switch(self, path: str, emptied: list[str]) -> None:
        """Point the table at the partitions written under ``path``. This operation is idempotent."""
        existing = set(self._partitions())
        added = []
        for partition in Folder(self.spark, path).subfolders():
            value = _parse_partition_value(partition.name)
            if value in existing:
                self._alter(
                    f"{self._spec(value)} SET LOCATION {quote_string_literal(partition.path)}"
                )
            else:
                added.append(
                    f"{self._spec(value)} LOCATION {quote_string_literal(partition.path)}"
                )
        if added:
            self._alter(f"ADD {' '.join(added)}")
        if dropped := existing.intersection(emptied):
            self._alter(f"DROP {', '.join(self._spec(value) for value in dropped)}")
        self._alter(f"UNSET TBLPROPERTIES ('{PENDING_SWITCH}')")

    def _set_properties(self, properties: Mapping[str, str]) -> None:
        pairs = ", ".join(
            f"{quote_string_literal(name)} = {quote_string_literal(value)}"
            for name, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({pairs})")

    def _settled_properties(self) -> dict[str, str]:
        """Return the table properties, raising if a partition switch is pending."""
        properties = self.properties()
        if PENDING_SWITCH in properties:
            raise RuntimeError(
                f"a write to {self.target} is unfinished; call create() once its run has ended"
            )
        return properties

    def _folder_of(self, value: str) -> Folder:
        return self._location(self._spec(value))

    def _location(self, partition_spec: str = "") -> Folder:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.target.sql} {partition_spec}"
        ).collect()
        details = dropwhile(lambda row: not row[0].startswith("# Detailed"), rows)
        return Folder(
            self.spark, next(row[1] for row in details if row[0] == "Location")
        )

    def _spec(self, value: str) -> str:
        literal = "NULL" if value == NULL_PARTITION else quote_string_literal(value)
        return f"PARTITION ({quoted_name(self._partition_field.name)} = {literal})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.target.sql} {clause}")
