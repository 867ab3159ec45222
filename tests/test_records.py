"""Tests for record type conversion, extra columns, and selecting a query's latest state."""

import pytest
from pyspark.sql.functions import udf

from querytrail.clock import EPOCH, MILLISECOND
from querytrail.operators.latest import get_latest_published, get_latest_state
from querytrail.operators.records import to_history_rows, with_extra_columns
from querytrail.schema import HISTORY_SCHEMA, RECORD_SCHEMA
from querytrail.sources.published import PUBLISHED_SCHEMA, read_published
from tests.builders import make_df, make_published_record, records, values


def test_converted_records_match_history_schema(spark):
    history_df = to_history_rows(make_df(spark, RECORD_SCHEMA, []))
    assert history_df.schema.simpleString() == HISTORY_SCHEMA.simpleString()


def test_epoch_milliseconds_convert_to_exact_timestamps(spark):
    epoch_millis = [-1, 0, 1_743_379_200_123, 1_743_379_200_999]
    df = make_df(
        spark,
        "query_end_time_ms long",
        [(ms,) for ms in [None, 2**63 - 1, *epoch_millis]],
    )
    assert values(to_history_rows(df)) == [
        (None,),
        (None,),
        *[(EPOCH + n * MILLISECOND,) for n in epoch_millis],
    ]


def test_fixed_schema_drops_unknown_fields_and_fills_missing_with_null(spark, tmp_path):
    make_df(spark, "query_id string, surprise int", [("a", 1)]).write.parquet(
        str(tmp_path / "log")
    )
    log_df = read_published(spark, str(tmp_path / "log"))
    assert log_df.schema == PUBLISHED_SCHEMA
    assert values(log_df, "query_id", "status") == [("a", None)]


@pytest.mark.parametrize("container", [list, dict])
def test_extra_columns_can_reference_previously_added_or_replaced_columns(
    spark, container
):
    definitions = container(
        [
            ("duration", "duration + 1"),
            ("tenfold", "duration * 10"),
            ("odd name", "tenfold + 1"),
        ]
    )
    assert values(
        with_extra_columns(make_df(spark, "duration long", [(0,)]), definitions)
    ) == [(1, 10, 11)]


def test_extra_column_can_call_registered_udf(spark):
    spark.udf.register("shouted", udf(lambda text: text.upper()))
    assert values(
        with_extra_columns(
            make_df(spark, "text string", [("a",)]), {"loud": "shouted(text)"}
        )
    ) == [("a", "A")]


def test_stale_record_is_latest_published_but_not_latest_state(spark):
    log_df = records(
        spark,
        make_published_record(
            "a", "04-01", "FINISHED", seen="04-01 01:00", is_final=True
        ),
        make_published_record(
            "a", "04-01", "RUNNING", seen="04-01 02:00", is_final=False
        ),
        make_published_record(None, "04-01"),
    )
    assert values(get_latest_published(log_df), "query_id", "status") == [
        ("a", "RUNNING")
    ]
    assert values(
        get_latest_state(log_df.union(log_df)), "query_id", "status", "versions"
    ) == [("a", "FINISHED", 2)]
