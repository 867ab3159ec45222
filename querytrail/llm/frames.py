"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from querytrail.folders import Folder
from querytrail.llm.batches import iter_batches, iter_rows, slices
from querytrail.operators.ordered import preceding_rows_window
from querytrail.scratch import materialize
from querytrail.session import by_default

# Shuffle files are not needed once a step's result is materialized. Small Arrow batches reduce off-heap memory usage.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "10m",
}

_RANK_BUCKETS = 2**16
_MIN_RANK_BUCKET_SIZE = 64


def stored(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``rows`` to the shared folder, clean up its shuffle files, and read the result back."""
    with by_default(rows.sparkSession, _STEP_SPARK_CONF):
        return materialize(rows, folder)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with internal columns. Null text becomes empty."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def text_key() -> Column:
    """Return a 128-bit hash of ``text``, treating null as an empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's key as ``document`` and all its columns as the struct ``row``."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows that can be evaluated without a Python worker."""
    schema = ddl_to_arrow_schema(columns)
    batches = list(iter_batches(rows, schema))
    return spark.createDataFrame(
        pa.Table.from_batches(batches) if batches else schema.empty_table()
    )


def flat_map_rows(
    rows: DataFrame, function: Callable[[tuple], Iterable[tuple]], columns: str
) -> DataFrame:
    """Flat-map ``function`` over each row, with output schema ``columns``. Intended for expensive per-row work."""
    schema = ddl_to_arrow_schema(columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            (output_row for row in iter_rows(batches) for output_row in function(row)),
            schema,
        )

    return rows.mapInArrow(map_partition, columns)


def flat_map_slices(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Iterable[tuple]], columns: str
) -> DataFrame:
    """Flat-map ``function`` over batch slices of bounded ``text`` size, with output schema ``columns``."""
    schema = ddl_to_arrow_schema(columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            (output_row for batch in slices(batches) for output_row in function(batch)),
            schema,
        )

    return rows.mapInArrow(map_partition, columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each group's rows, sorted by ``order``, through ``function``. Small groups share Arrow batches."""
    schema = ddl_to_arrow_schema(columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), attrgetter(*keys))
        return iter_batches(
            (output_row for _, group in groups for output_row in function(group)),
            schema,
        )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(map_partition, columns)
    )


def count_by_key(rows: DataFrame, key: str) -> dict[int, int]:
    """Collect the row count for each value of ``key`` to the driver. The key must have bounded cardinality."""
    with by_default(rows.sparkSession, _STEP_SPARK_CONF):
        return dict(rows.groupBy(key).count().collect())


def with_rank(
    rows: DataFrame, key: str, counts: Mapping[int, int], order: str
) -> DataFrame:
    """Add ``rank``, a contiguous zero-based row number within each ``key``. ``counts`` holds the row count per key.

    Each key is salted by a hash of ``order`` into a number of buckets proportional to its row count. Rows are numbered
    within their bucket and offset by the total size of the preceding buckets. There are at most 65,536 buckets plus
    one per key, which bounds the size of both broadcasts.
    """
    bucket_size = max(_MIN_RANK_BUCKET_SIZE, -(-sum(counts.values()) // _RANK_BUCKETS))
    buckets_per_key = [
        (value, -(-count // bucket_size)) for value, count in counts.items()
    ]
    salted = rows.join(
        broadcast(
            create_local_dataframe(
                rows.sparkSession, buckets_per_key, f"{key} long, _buckets long"
            )
        ),
        key,
    )
    salted = salted.withColumn("_bucket", pmod(xxhash64(order), "_buckets"))
    preceding_count = coalesce(
        F.sum("count").over(preceding_rows_window([key], "_bucket")), lit(0)
    )
    bucket_offsets = (
        salted.groupBy(key, "_bucket")
        .count()
        .select(key, "_bucket", preceding_count.alias("_before"))
    )
    numbered = salted.withColumn(
        "_number", row_number().over(Window.partitionBy(key, "_bucket").orderBy(order))
    )
    ranked = numbered.join(broadcast(bucket_offsets), [key, "_bucket"])
    return ranked.select(
        *rows.columns, (col("_before") + col("_number") - 1).alias("rank")
    )
