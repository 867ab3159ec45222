"""Strict JSON parsing.

``from_json`` is permissive: it accepts single quotes, ignores content after the first value, keeps duplicate keys,
rounds decimals to doubles and cannot distinguish ``"17"`` from ``17`` once both are parsed as strings.
These expressions address those limitations, each in roughly linear time in the input length.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from querytrail.schema import STRING_MAP_TYPE

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339

# Randomly generated on each run to avoid collisions with input data.
_MARKER = f"~{uuid.uuid4().hex}"
_SENTINEL_OBJECT = f'{{"{_MARKER}":""}}'

# Group 2 is the next number that the parser would round or reject. Group 1 is the text since the previous match.
_UP_TO_LOSSY_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?+[0-9]{1,99}+(?![0-9.eE]))*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,\]}])"
)
_TRAILING_ZEROS = r"\A(-?+[0-9]++\.(?:[0-9]*[1-9]|0))0*+\z"
_EXACT_AS_DOUBLE = r"\A-?+[0-9.]{1,15}+[eE][+-]?+[0-9]{1,2}+\z"


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"\A\s*+\z")


def parse_json_permissive(text: Column, schema: StructType) -> Column:
    """Parse a JSON object with ``schema``. Values that do not match their type become null.

    Strings returned by this function or ``parse_json_strict`` must be passed through ``as_written``, and maps through
    ``normalize_string_map``.
    """
    return from_json(_mark_lossy_numbers(text), schema, _STRICT_JSON_OPTIONS)


def parse_json_strict(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` if it is exactly one JSON object matching ``schema``, ignoring whitespace; otherwise return null.

    String fields accept any value. The input is parsed as an array element between two sentinels it cannot forge.
    Input that is truncated, has trailing content or closes the array early displaces a sentinel and is rejected.
    """
    is_map = isinstance(schema, MapType)
    element_type = (
        schema if is_map else StructType(list(schema)).add(_MARKER, StringType())
    )
    wrapped_json = concat(
        lit(f'{{"_frame":[{_SENTINEL_OBJECT},'), text, lit(f",{_SENTINEL_OBJECT}]}}")
    )

    def extract_payload(parsed: Column) -> Column:
        start_sentinel, payload, end_sentinel = (
            get(parsed["_frame"], index) for index in range(3)
        )
        is_valid = (
            parsed["_error"].isNull()
            & start_sentinel[_MARKER].isNotNull()
            & end_sentinel[_MARKER].isNotNull()
        )
        return when(is_valid, payload if is_map else payload.dropFields(f"`{_MARKER}`"))

    wrapper_schema = (
        StructType().add("_frame", ArrayType(element_type)).add("_error", StringType())
    )
    return transform(
        array(parse_json_permissive(wrapped_json, wrapper_schema)), extract_payload
    )[0]


def as_written(value: Column) -> Column:
    """Strip the markers from a parsed string, restoring its numbers exactly as they appeared in the source."""
    return when(
        value.contains(_MARKER), regexp_replace(value, f'"?{_MARKER}([^"]*+)"?', "$1")
    ).otherwise(value)


def normalize_string_map(map_col: Column) -> Column:
    """Normalize a parsed map for storage: keep the last value per key and write decimals in their shortest form.

    No precision is lost. Scientific notation is expanded only if the result is exact and at most 115 digits long.
    """

    def normalize_value(_key: Column, value: Column) -> Column:
        number = substr(value, lit(len(_MARKER) + 1))
        expanded = call_function(
            "format_number", number.cast("double"), lit(_PLAIN_DECIMAL_FORMAT)
        )
        trimmed = regexp_replace(number, _TRAILING_ZEROS, "$1")
        normalized = when(number.rlike(_EXACT_AS_DOUBLE), expanded).otherwise(trimmed)
        return when(value.startswith(_MARKER), normalized).otherwise(as_written(value))

    return transform_values(_deduplicate_map_keys(map_col), normalize_value)


def infer_field_types(text: Column) -> Column:
    """Map each field of a JSON object to its JSON type name, or return null if ``text`` is not a single valid object.

    A space is inserted after every double quote. The parser ignores it between tokens, but it gives every string
    a leading space, which distinguishes JSON strings from other values once all are parsed as strings.
    """

    def infer_type(_key: Column, value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith(" "), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(rf"\A(?:{_MARKER})?-?[0-9]++\z"), "integer")
            .otherwise("fraction")
        )

    padded_fields = parse_json_strict(
        replace(text, lit('"'), lit('" ')), STRING_MAP_TYPE
    )
    types = transform(
        array(padded_fields),
        lambda fields: transform_values(_deduplicate_map_keys(fields), infer_type),
    )[0]
    return transform_keys(
        types, lambda key, _: replace(substr(key, lit(2)), lit('" '), lit('"'))
    )


def _mark_lossy_numbers(text: Column) -> Column:
    """Convert decimals and very long integers to marker-prefixed strings so that the parser preserves them exactly."""
    return regexp_replace(text, _UP_TO_LOSSY_NUMBER, f'$1"{_MARKER}$2"')


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each duplicate key by sorting the entries and comparing adjacent keys."""

    def add_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"), index.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda item, index: ~item["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )["entry"]

    keys = map_keys(map_col)
    sorted_entries = sort_array(transform(map_entries(map_col), add_index))
    deduplicated = map_from_entries(
        transform(array(sorted_entries), keep_last_per_key)[0]
    )
    return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(
        map_col
    )
