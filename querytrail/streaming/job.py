"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from querytrail.session import ROCKSDB_STATE_STORE_SETTINGS, by_default

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


class StreamJob(ABC):
    """A streaming job that applies each micro-batch to its target tables.

    After a restart, Spark replays the uncommitted batch. Every ``apply_batch`` implementation is idempotent,
    which gives exactly-once results.
    """

    def start(
        self, stream: DataFrame, checkpoint_path: str, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, or resume it from ``checkpoint_path`` on shared storage.

        ``trigger`` is passed to Spark: ``availableNow=True`` processes all available data and then stops.
        By default a batch starts every 30 seconds until the query is stopped.
        """
        updates = self.transform(stream)
        self.prepare(updates)
        writer = updates.writeStream.foreachBatch(self.apply_batch).outputMode("update")
        with by_default(stream.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**(trigger or DEFAULT_TRIGGER))
                .start()
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``. Spark manages any state."""
        return stream

    @abstractmethod
    def prepare(self, updates: DataFrame) -> None:
        """Prepare the target tables to receive the transformed stream."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from the target tables."""
