"""Convert service records to history table rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from querytrail.functions.quoting import quoted_name
from querytrail.functions.times import from_epoch_ms, is_impossible_ms
from querytrail.schema import TIME_COLUMNS

log = logging.getLogger(__name__)

ExtraColumns = Mapping[str, str] | Iterable[tuple[str, str]]


def to_history_rows(records: DataFrame) -> DataFrame:
    """Replace each epoch-millisecond field with its timestamp column. All other columns pass through."""
    ts_names = {f"{name}_ms": name for name in TIME_COLUMNS}
    return records.select(
        [
            (
                from_epoch_ms(name).alias(ts_names[name])
                if name in ts_names
                else quoted_name(name)
            )
            for name in records.columns
        ]
    )


def has_out_of_range_timestamp(records: DataFrame) -> Column:
    """Whether one of a record's time fields has a value that no timestamp can hold."""
    return reduce(or_, map(is_impossible_ms, _time_fields(records)))


def log_out_of_range_timestamps(records: DataFrame) -> None:
    """Log how many values of each time field no timestamp can hold, since typing turns them into null.

    On Parquet the statistics of the files answer this without reading their rows, unless there is such a value.
    """
    fields = _time_fields(records)
    counts = [count_if(is_impossible_ms(field)) for field in fields]
    for field, count in zip(
        fields, records.filter(has_out_of_range_timestamp(records)).agg(*counts).first()
    ):
        if count:
            log.warning(
                "%d records have a %s that no timestamp can hold; it is taken as null",
                count,
                field,
            )


def with_extra_columns(df: DataFrame, definitions: ExtraColumns) -> DataFrame:
    """Add or replace columns defined as SQL expressions. Each expression can reference earlier results."""
    for name, expression in (
        definitions.items() if isinstance(definitions, Mapping) else definitions
    ):
        df = df.withColumn(name, expr(expression))
    return df


def _time_fields(records: DataFrame) -> list[str]:
    return [f"{name}_ms" for name in TIME_COLUMNS if f"{name}_ms" in records.columns]
