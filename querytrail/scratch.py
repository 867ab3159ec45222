"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss.

The folder is configured by ``spark.checkpoint.dir``. This module writes to new, randomly named
subfolders and never deletes any other path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from querytrail.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let the next step read an intermediate result with more tasks than wrote it.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(8 * 2**20)}


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="querytrail-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder that is deleted when the application exits."""
    folder = get_shared_folder(spark) / f"querytrail-{purpose}-{uuid.uuid4().hex}"
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create an empty folder that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = folder.hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under ``folder`` and read them back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer accurate size
    statistics for join planning. If no folder is given, the files are kept until the application exits.
    """
    output_folder = (
        folder or create_scratch_folder(rows.sparkSession, "result")
    ) / uuid.uuid4().hex
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(output_folder.path)
    return output_folder.spark.read.schema(rows.schema).parquet(output_folder.path)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block.

    Pass ``reader`` to read a micro-batch back in the main session, as stateful streams disable adaptive execution.
    """
    with temporary_folder(reader or rows.sparkSession, "staged") as folder:
        yield materialize(rows, folder)
