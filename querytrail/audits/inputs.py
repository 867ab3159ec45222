"""Profile the raw JSON input before schema enforcement drops or rejects any data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, isnull, size, when
from pyspark.sql.types import StringType, StructType

from querytrail.functions.fields import all_not_null
from querytrail.functions.json_text import (
    infer_field_types,
    parse_json_permissive,
    normalize_string_map,
    parse_json_strict,
)
from querytrail.operators.chains import follow_chains
from querytrail.operators.lookup import join_lookup
from querytrail.schema import MAP_FIELDS, RECORD_FIELDS, RECORD_SCHEMA
from querytrail.scratch import materialize
from querytrail.sources.pages import parse_page_bodies


def explode_map_entries(lines: DataFrame) -> DataFrame:
    """Explode each line's ``metrics`` and ``channel_used`` into one row per entry, normalized as during a load."""
    text = col("line_text")
    is_object = parse_json_strict(
        text, StructType().add("query_id", StringType())
    ).isNotNull()
    maps = parse_json_permissive(
        text, StructType([RECORD_SCHEMA[name] for name in MAP_FIELDS])
    )
    return (
        lines.filter(is_object)
        .select("line_id", inline(array(maps)))
        .unpivot(["line_id"], list(MAP_FIELDS), "map_name", "entries")
        .select(
            "line_id",
            "map_name",
            explode(normalize_string_map(col("entries"))).alias(
                "entry_key", "entry_value"
            ),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each observed top-level field and JSON type, whether the field is in the schema, and when it was seen."""
    return (
        lines.select(
            "landed_at",
            explode(infer_field_types(col("line_text"))).alias(
                "field_name", "json_type"
            ),
        )
        .groupBy("field_name", "json_type")
        .agg(
            col("field_name").isin(*RECORD_FIELDS).alias("in_schema"),
            count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Follow the page tokens of each recorded fetch and classify the chain as ``complete``, ``broken`` or ``loop``.

    A valid page without a token starts a chain. If a token has several valid responses, the smallest page_id is used.
    """
    valid_pages = parse_page_bodies(pages).filter(isnull("problem"))
    valid_pages = materialize(
        valid_pages.select(
            "page_id", "page_token", "next_page_token", size("res").alias("records")
        )
    )
    successors = (
        valid_pages.filter(all_not_null("page_token"))
        .groupBy(col("page_token").alias("next_page_token"))
        .agg(F.min("page_id").alias("successor"))
    )
    nodes = join_lookup(valid_pages, successors, ["next_page_token"]).select(
        col("page_id").alias("node"),
        "successor",
        col("records").cast("long").alias("weight"),
    )
    first_pages = valid_pages.filter(isnull("page_token")).select(
        col("page_id").alias("node")
    )
    last_pages = valid_pages.select(
        col("page_id").alias("last"), isnull("next_page_token").alias("is_end")
    )
    return (
        follow_chains(nodes)
        .join(first_pages, "node")
        .join(last_pages, "last")
        .select(
            col("node").alias("first_page_id"),
            col("last").alias("last_page_id"),
            col("length").alias("pages"),
            col("weight").alias("records"),
            when(col("loops"), "loop")
            .when(col("is_end"), "complete")
            .otherwise("broken")
            .alias("outcome"),
        )
    )
