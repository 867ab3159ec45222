"""JSON parsing and validation against the record schema, shared by export lines and API page records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from querytrail.functions.fields import missing_key_reason, all_not_null
from querytrail.functions.json_text import (
    as_written,
    parse_json_permissive,
    is_blank,
    normalize_string_map,
    parse_json_strict,
)
from querytrail.schema import MAP_FIELDS, RECORD_FIELDS, RECORD_SCHEMA

_ALL_STRINGS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in RECORD_FIELDS]
)
_TYPED_FIELDS = [
    field.name for field in RECORD_SCHEMA if field.dataType != StringType()
]


def parse_records(df: DataFrame, json_column: str) -> DataFrame:
    """Parse and validate the record in ``json_column``, adding the 20 raw fields, ``reason`` and ``bad_field``.

    ``reason`` is null for an accepted record, and otherwise the first that applies: ``blank``; ``malformed``, for
    anything but one complete JSON object; ``bad_type``, with the first mismatched field in ``bad_field``;
    ``no_query_id``; ``no_start``. String fields accept any value as text, and unknown fields are dropped.

    JSON that passes strict parsing is parsed once. The rest is reparsed with both an all-string schema and the
    typed schema: a value present in the first result but not in the second is a type mismatch.
    """
    json_text = col(json_column)
    strict = col("_sound")
    untyped = col("_as_text")
    typed = col("_typed")

    def check_field_type(name: str) -> Column:
        failed = (
            typed[name].isNull()
            if name in MAP_FIELDS
            else ~typed[name].cast("string").eqNullSafe(untyped[name])
        )
        return when(untyped[name].isNotNull() & failed, name)

    def extract_field(name: str) -> Column:
        if name in MAP_FIELDS:
            return normalize_string_map(typed[name]).alias(name)
        return (
            typed[name] if name in _TYPED_FIELDS else as_written(typed[name])
        ).alias(name)

    reason = (
        when(
            strict.isNull() & untyped.isNull(),
            when(is_blank(json_text), "blank").otherwise("malformed"),
        )
        .when(isnotnull("bad_field"), "bad_type")
        .otherwise(missing_key_reason(typed["query_id"], typed["query_start_time_ms"]))
    )
    fallback_parse = struct(
        when(strict.isNull(), parse_json_strict(json_text, _ALL_STRINGS_SCHEMA)).alias(
            "_as_text"
        ),
        coalesce(strict, parse_json_permissive(json_text, RECORD_SCHEMA)).alias(
            "_typed"
        ),
    )
    # Generators stop the optimizer from duplicating the JSON parse in every filter that uses a parsed field.
    return (
        df.withColumn(
            "_sound", explode(array(parse_json_strict(json_text, RECORD_SCHEMA)))
        )
        .select("*", inline(array(fallback_parse)))
        .withColumn("bad_field", coalesce(*map(check_field_type, _TYPED_FIELDS)))
        .select(
            *df.columns,
            *map(extract_field, RECORD_FIELDS),
            reason.alias("reason"),
            "bad_field",
        )
    )


def accepted(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw fields and ``extra_columns`` of the accepted records."""
    return parsed.filter(isnull("reason")).select(*RECORD_FIELDS, *extra_columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected input rows with their ``reason`` and ``bad_field``."""
    return parsed.filter(all_not_null("reason")).drop(*RECORD_FIELDS)


def clear_accepted_json(parsed: DataFrame, json_column: str) -> DataFrame:
    """Null out the raw JSON of accepted records to halve the staged data. Only quarantined records need it."""
    return parsed.withColumn(json_column, when(isnotnull("reason"), col(json_column)))
