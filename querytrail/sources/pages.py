"""Parsing of paginated API responses, given as rows with at least ``http_status`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from querytrail.functions.json_text import (
    as_written,
    parse_json_permissive,
    parse_json_strict,
)
from querytrail.operators.latest import greatest_per_query
from querytrail.schema import RECORD_FIELDS
from querytrail.sources.json_records import accepted, parse_records, clear_accepted_json

FETCH_ORDER = ("fetched_at", "page_id", "position")


def parse_page_bodies(pages: DataFrame) -> DataFrame:
    """Add each page's ``next_page_token``, its records as JSON strings in ``res``, and a ``problem`` if invalid."""
    body = col("body")
    envelope = parse_json_strict(
        body, StructType().add("next_page_token", StringType())
    )
    page_error = when(col("http_status") != 200, "error_answer").when(
        isnull("_envelope"), "malformed_page"
    )
    records = parse_json_permissive(
        body, StructType().add("res", ArrayType(StringType()))
    )["res"]
    return pages.withColumn("_envelope", explode(array(envelope))).select(
        *pages.columns,
        page_error.alias("problem"),
        as_written(col("_envelope.next_page_token")).alias("next_page_token"),
        when(
            page_error.isNull(), coalesce(transform(records, as_written), array())
        ).alias("res"),
    )


def parse_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages and apply ``parse_records``. An invalid page yields one rejected row with a null position."""
    json_texts = coalesce("res", array("body"))
    records = parse_page_bodies(pages).select(
        "page_id",
        "fetched_at",
        "http_status",
        "problem",
        posexplode(json_texts).alias("position", "text"),
    )
    is_valid_page = isnull("problem")
    validation_columns = {
        "reason": coalesce("problem", "reason"),
        "bad_field": when(is_valid_page, col("bad_field")),
        "position": when(is_valid_page, col("position")),
    }
    return clear_accepted_json(
        parse_records(records, "text").withColumns(validation_columns).drop("problem"),
        "text",
    )


def get_latest_fetched(parsed: DataFrame) -> DataFrame:
    """Return the raw fields of the most recently fetched accepted record for each query."""
    return greatest_per_query(accepted(parsed, *FETCH_ORDER), FETCH_ORDER).select(
        *RECORD_FIELDS
    )
