"""A log table that is appended to one batch at a time, such as a quarantine table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from querytrail.clock import utc_now
from querytrail.tables.partitioned import PartitionedTable

FOLD_EVERY = 16


class BatchLog(PartitionedTable):
    """Stores each row with its ``batch_label``. Writing the latest batch again overwrites it.

    Partitions are named after the sequence number and label of their last batch. Every 16th batch is compacted with
    the previous 15, every 256th with the previous 255, and so on, so the partition count grows logarithmically.
    """

    _partition_field = StructField("batch", StringType())

    def create(self, schema: StructType, replace: bool = False) -> None:
        labeled_schema = StructType(
            [*schema.fields, StructField("batch_label", StringType())]
        )
        super().create(labeled_schema, replace)
        self.widen(labeled_schema)

    def read(self) -> DataFrame:
        return super().read().drop("batch_label")

    def put(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as micro-batch ``batch_id`` or, without an ID, as a new batch labeled with the current time.

        Creates the table or evolves its schema as needed.
        """
        label = (
            f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            if batch_id is None
            else str(batch_id)
        )
        self.create(df.schema)
        partitions_by_seq = {
            int(name.partition("_")[0]): name
            for name in self._partitions()
            if "_" in name
        }
        latest_seq = max(partitions_by_seq, default=0)
        batch_seq = (
            latest_seq
            if partitions_by_seq.get(latest_seq) == f"{latest_seq}_{label}"
            else latest_seq + 1
        )
        compaction_span = 1
        while batch_seq % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY

        output_rows = df.withColumn("batch_label", lit(label))
        if replaced_partitions := [
            name
            for seq, name in partitions_by_seq.items()
            if seq > batch_seq - compaction_span
        ]:
            retained_rows = self._scan().filter(
                col("batch").isin(replaced_partitions) & (col("batch_label") != label)
            )
            output_rows = retained_rows.unionByName(
                output_rows, allowMissingColumns=True
            )
        output_rows = self._conformed(
            output_rows.withColumn("batch", lit(f"{batch_seq}_{label}"))
        )
        self._replace_partitions(output_rows.hint("rebalance"), replaced_partitions)
