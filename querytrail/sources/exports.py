"""Readers for export files: a folder of JSON Lines files with one query snapshot per line.

Jobs consume the lines as rows of ``line_id``, ``file_name``, ``landed_at`` and ``line_text``,
where ``line_id`` increases in arrival order. The rows may come from a table or, as here, from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under ``path``. Large files are read in parallel."""
    return with_line_ids(
        _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(path))
    )


def stream_export_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files as they land under ``path``. Line IDs can only be assigned within a micro-batch.

    By default Spark skips files over a week older than the newest, so ``maxFileAge`` is raised to include late files.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **_TEXT_OPTIONS
    )
    return _with_file_metadata(reader.text(path))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` column, if missing, that orders lines by landing time, file name and position in the file."""
    if "line_id" in lines.columns:
        return lines
    line_id = struct(
        "landed_at",
        "file_name",
        "split_offset",
        monotonically_increasing_id().alias("row"),
    )
    return lines.select(line_id.alias("line_id"), "file_name", "landed_at", "line_text")


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_block_start").alias("split_offset"),
        col("value").alias("line_text"),
    )
