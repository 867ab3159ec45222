"""Replay a stored table through a streaming job, to backfill its tables or test it before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from querytrail.scratch import SPLITTABLE_PARQUET_OPTIONS, temporary_folder
from querytrail.session import by_default
from querytrail.streaming.job import StreamJob


def replay(
    df: DataFrame, arrival_column: str, job: StreamJob, batches: int = 3
) -> DataFrame:
    """Feed ``df`` to ``job`` as a file stream, in roughly equal ``batches`` split on the numeric ``arrival_column``.

    The query is stopped halfway and restarted from its checkpoint to simulate a production restart.
    Returns the job's result after the last batch.
    """
    spark = df.sparkSession
    boundaries = df.approxQuantile(
        arrival_column, [i / batches for i in range(1, batches)], 0.01
    )
    batch_index = sum(
        ((col(arrival_column) > boundary).cast("int") for boundary in boundaries),
        lit(0),
    )
    one_state_store_per_core = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with temporary_folder(spark, "replay") as folder:
        staging_folder = folder / "waiting"
        input_folder = folder / "inbox"
        df.withColumn("delivery", batch_index).write.options(
            **SPLITTABLE_PARQUET_OPTIONS
        ).partitionBy("delivery").parquet(staging_folder.path)
        input_folder.create()
        stream = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(input_folder.path)
        )
        batch_folders = sorted(
            staging_folder.subfolders(),
            key=lambda subfolder: (len(subfolder.name), subfolder.name),
        )
        midpoint = len(batch_folders) // 2
        for run_folders in (batch_folders[:midpoint], batch_folders[midpoint:]):
            with by_default(spark, one_state_store_per_core):
                query = job.start(
                    stream, (folder / "checkpoint").path, processingTime="0 seconds"
                )
            try:
                for batch_folder in run_folders:
                    batch_folder.move_to(input_folder / batch_folder.name)
                    query.processAllAvailable()
            finally:
                query.stop()
    return job.result()
