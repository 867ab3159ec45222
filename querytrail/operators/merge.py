"""Upserts, as functions from the stored rows and a batch to the rows after the merge.

A batch has at most one row per key; the stored side may repeat a key any number of times. A merge is therefore
a left join plus an anti join rather than one full outer join: adaptive execution can split a hot key
on the left of a left join, but on neither side of a full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_json, when

from querytrail.clock import midnight
from querytrail.functions.fields import all_not_null
from querytrail.functions.quoting import quoted_name
from querytrail.functions.sql_text import fingerprint
from querytrail.operators.lookup import join_lookup

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def merge_lower_bound(start_time: datetime | None) -> datetime:
    """The earliest stored start that a load beginning at ``start_time`` can match: that day's UTC midnight."""
    if start_time is None:
        raise ValueError(
            "a merge needs the start time of its load, which bounds the stored rows it may match"
        )
    return midnight(start_time)


def merge_history(
    stored: DataFrame, batch: DataFrame, start_time: datetime | None
) -> DataFrame:
    """Upsert by query_id, the last writer winning. ``merge_action`` says updated, inserted or kept.

    A batch row overwrites every stored row with its query_id that starts on or after the day of ``start_time``.
    Without such a row it is inserted. Older rows, and rows without an id or a start, pass through unshuffled.
    """
    start = col("query_start_time")
    return _merge(
        stored,
        batch,
        start.isNotNull() & (start >= merge_lower_bound(start_time)),
        version=(),
    )


def merge_anywhere(
    stored: DataFrame, batch: DataFrame, version: Sequence[str] = ()
) -> DataFrame:
    """Upsert by query_id, whenever the stored row starts.

    With ``version`` columns the greater version wins, so the order and repetition of batches do not matter.
    """
    return _merge(stored, batch, lit(True), version)


def update_matched_rows(
    stored: DataFrame, batch: DataFrame, version: Sequence[str] = ()
) -> DataFrame:
    """The stored rows, each taking the values of the batch row with its query_id, nulls included.

    Columns are matched by name. One that the batch lacks keeps its stored value; one that only the batch has
    is added. With ``version`` columns, a stored row is overwritten only by a greater version.
    """
    stored_names = {name.lower(): quoted_name(name) for name in stored.columns}
    batch_names = {name.lower(): quoted_name(name) for name in batch.columns}
    names = stored_names | {
        key: name for key, name in batch_names.items() if key not in stored_names
    }

    def merged(key: str, name: str) -> str:
        old = f"stored.{name}" if key in stored_names else "NULL"
        return (
            f"if(merge_action = 'updated', batch.{name}, {old}) AS {name}"
            if key in batch_names
            else old
        )

    overwritten = isnotnull("batch.query_id")
    if version:
        newer, older = (
            struct([f"{side}.{quoted_name(name)}" for name in version])
            for side in ("batch", "stored")
        )
        overwritten &= newer > older
    return (
        stored.alias("stored")
        .join(_prepare_batch_for_join(batch), _query_id_join_condition(), "left")
        .withColumn("merge_action", when(overwritten, "updated").otherwise("kept"))
        .selectExpr(*[merged(key, name) for key, name in names.items()], "merge_action")
    )


def drop_unchanged_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch less the rows that equal every stored row with their query_id, and so would change nothing.

    ``stored`` needs all of the batch's columns. Only a digest per id is shuffled for it: the SHA-256 of the row as
    JSON, which keeps every null in its place. Digests are compared by order rather than as join keys, so a batch that
    is partitioned by id is not shuffled again.
    """
    row = struct(
        *[
            col(quoted_name(name)).alias(str(place))
            for place, name in enumerate(batch.columns)
        ]
    )
    digest = fingerprint(to_json(row, _LOSSLESS_JSON))
    by_id = stored.select(
        col("query_id").alias("_id"), digest.alias("_digest")
    ).groupBy("_id")
    digests = by_id.agg(F.min("_digest").alias("_low"), F.max("_digest").alias("_high"))
    same = [
        col("query_id") == col("_id"),
        col("_digest") <= col("_low"),
        col("_digest") >= col("_high"),
    ]
    return (
        batch.withColumn("_digest", digest)
        .join(digests, same, "left_anti")
        .drop("_digest")
    )


def replace_by_key(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], keep: Column | None = None
) -> DataFrame:
    """Delete every stored row that has a key of the batch, and add the batch rows that meet ``keep``."""
    added = batch if keep is None else batch.filter(keep)
    return join_lookup(stored, batch, keys, "left_anti").unionByName(
        added, allowMissingColumns=True
    )


def _merge(
    stored: DataFrame, batch: DataFrame, may_match: Column, version: Sequence[str]
) -> DataFrame:
    may_match &= col("query_id").isNotNull()
    candidates = stored.filter(may_match)
    stored_ids = candidates.select("query_id").distinct().alias("stored")
    unmatched = (
        _prepare_batch_for_join(batch)
        .join(stored_ids, _query_id_join_condition(), "left_anti")
        .union(batch.filter(isnull("query_id")))
    )
    return (
        update_matched_rows(candidates, batch, version)
        .unionByName(
            unmatched.withColumn("merge_action", lit("inserted")),
            allowMissingColumns=True,
        )
        .unionByName(
            stored.filter(~may_match).withColumn("merge_action", lit("kept")),
            allowMissingColumns=True,
        )
    )


def _prepare_batch_for_join(batch: DataFrame) -> DataFrame:
    """Both joins take the batch in exactly this form, so they share one shuffle of it."""
    return batch.filter(all_not_null("query_id")).alias("batch")


def _query_id_join_condition() -> Column:
    """Null-safe for the reason given at ``look_up``. The batch side has no null id that could match."""
    return col("stored.query_id").eqNullSafe(col("batch.query_id"))
