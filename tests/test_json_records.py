"""Tests for strict JSON parsing. All inputs are synthetic, and the malformed ones are deliberately corrupted."""

import json
import random
import time

import pytest
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import BooleanType, LongType, MapType

from querytrail.audits.inputs import (
    explode_map_entries,
    audit_pagination,
    detect_schema_drift,
)
from querytrail.functions.json_text import infer_field_types
from querytrail.schema import RECORD_SCHEMA
from querytrail.sources.json_records import parse_records
from querytrail.sources.pages import parse_page_records
from querytrail.sources.snapshot import PAGES_SCHEMA
from tests.builders import make_df, values

REQUIRED_FIELDS_JSON = '"query_id":"a","query_start_time_ms":5'
JSON_SUFFIXES = [
    f"{{{REQUIRED_FIELDS_JSON}}}",
    f',{{{REQUIRED_FIELDS_JSON}}}],"has_next_page":false}}',
    ',{"x":1}]}',
    ",null]} junk",
    ',{}],"x":[1',
    f'],"_frame":[{{}},{{{REQUIRED_FIELDS_JSON}}}',
]
PYTHON_TYPES = {LongType: int, BooleanType: bool, MapType: dict}


def lines(spark, *texts):
    return make_df(spark, "line_id long, line_text string", list(enumerate(texts)))


def validate_with_spark(spark, texts):
    parsed_df = parse_records(lines(spark, *texts), "line_text")
    return {
        text: (reason, field)
        for text, reason, field in values(parsed_df, "line_text", "reason", "bad_field")
    }


def test_reports_first_applicable_rejection_reason(spark):
    expected = {
        f" \t{{{REQUIRED_FIELDS_JSON}}}\r\n": (None, None),
        f'{{{REQUIRED_FIELDS_JSON},"duration":-9223372036854775808,"metrics":null,"Duration":"x","_error":1}}': (
            None,
            None,
        ),
        '{"query_id":"","query_start_time_ms":0}': (None, None),
        None: ("blank", None),
        " \t\v\f": ("blank", None),
        "\N{NO-BREAK SPACE}": ("malformed", None),
        "null": ("malformed", None),
        f"[{{{REQUIRED_FIELDS_JSON}}}]": ("malformed", None),
        f"{{{REQUIRED_FIELDS_JSON}": ("malformed", None),
        f"{{{REQUIRED_FIELDS_JSON}}} tail": ("malformed", None),
        f"{{{REQUIRED_FIELDS_JSON}}},{{{REQUIRED_FIELDS_JSON}}}": ("malformed", None),
        f"{{{REQUIRED_FIELDS_JSON},}}": ("malformed", None),
        f'{{{REQUIRED_FIELDS_JSON},"x":NaN}}': ("malformed", None),
        f"{{{REQUIRED_FIELDS_JSON},'x':1}}": ("malformed", None),
        f'{{{REQUIRED_FIELDS_JSON},"duration":"17"}}': ("bad_type", "duration"),
        f'{{{REQUIRED_FIELDS_JSON},"duration":17.0}}': ("bad_type", "duration"),
        f'{{{REQUIRED_FIELDS_JSON},"duration":1e3}}': ("bad_type", "duration"),
        f'{{{REQUIRED_FIELDS_JSON},"duration":9223372036854775808}}': (
            "bad_type",
            "duration",
        ),
        f'{{{REQUIRED_FIELDS_JSON},"duration":{"9" * 1200}}}': ("bad_type", "duration"),
        f"{{{REQUIRED_FIELDS_JSON},1.5:1}}": ("malformed", None),
        f'{{{REQUIRED_FIELDS_JSON},"duration":1,"duration":"slow"}}': (
            "bad_type",
            "duration",
        ),
        f'{{{REQUIRED_FIELDS_JSON},"duration":"slow","duration":1}}': (None, None),
        '{"is_final":"true","metrics":"{}"}': ("bad_type", "metrics"),
        "{}": ("no_query_id", None),
        '{"query_id":"a","query_start_time_ms":null}': ("no_start", None),
    }
    assert validate_with_spark(spark, expected) == expected


def validate_with_python(text):
    try:
        record = json.loads(text)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("malformed" if text.strip() else "blank", None)
    for field in RECORD_SCHEMA:
        value = record.get(field.name)
        expected_type = PYTHON_TYPES.get(type(field.dataType))
        if (
            value is not None
            and expected_type
            and (
                type(value) is not expected_type
                or (expected_type is int and not -(2**63) <= value < 2**63)
            )
        ):
            return ("bad_type", field.name)
    if record.get("query_id") is None:
        return ("no_query_id", None)
    return ("no_start" if record.get("query_start_time_ms") is None else None, None)


def test_validation_matches_python_parser_on_fuzzed_lines(spark):
    metrics = r'{"a":[1,{"b":"é\""}]}'
    valid_json = f'{{{REQUIRED_FIELDS_JSON},"metrics":{metrics},"is_final":true,"x":-1.5e3,"duration":922337203685477580}}'
    rng = random.Random(1)

    def make_fuzzed_line():
        text = valid_json + rng.choice(["", "", *JSON_SUFFIXES])
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\ \t09.e-'])
                + text[offset + rng.randrange(3) :]
            )
        return text

    texts = {make_fuzzed_line() for _ in range(5000)}
    assert validate_with_spark(spark, texts) == {
        text: validate_with_python(text) for text in texts
    }


def test_all_readers_reject_trailing_record_or_page_fragment(spark):
    texts = [
        f'{{{REQUIRED_FIELDS_JSON},"metrics":{{"a":1}},"res":[{{{REQUIRED_FIELDS_JSON}}}]}}{suffix}'
        for suffix in JSON_SUFFIXES
    ]
    assert set(validate_with_spark(spark, texts).values()) == {("malformed", None)}
    lines_df = lines(spark, *texts).withColumn("landed_at", lit(0))
    assert (
        explode_map_entries(lines_df).isEmpty()
        and detect_schema_drift(lines_df).isEmpty()
    )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, 200, None, text) for page_id, text in enumerate(texts)],
    )
    assert (
        values(parse_page_records(pages_df), "reason")
        == [("malformed_page",)] * len(texts)
        and audit_pagination(pages_df).isEmpty()
    )


@pytest.mark.parametrize("reader", ["report", "line", "page"])
def test_preserves_numeric_precision(spark, reader):
    expected = {
        "0.0001": "0.0001",
        '"1.0E-4"': "1.0E-4",
        "[0.0001, 12345678.5]": "[0.0001,12345678.5]",
        '{"x": "a 1.50 \\"", "y": 1e999}': '{"x":"a 1.50 \\"","y":1e999}',
        "12345678901234567.5": "12345678901234567.5",
        "1e999": "1e999",
        "-1e-05": "-0.00001",
        "2.000": "2.0",
        "9" * 1200: "9" * 1200,
    }
    text = (
        f'{{{REQUIRED_FIELDS_JSON},"metrics":{{'
        + ",".join(f'"{key}":{value}' for key, value in enumerate(expected))
        + "}}"
    )
    if reader == "report":
        entries_df = explode_map_entries(lines(spark, text)).select(
            "entry_key", "entry_value"
        )
    elif reader == "line":
        entries_df = parse_records(lines(spark, text), "line_text").select(
            explode("metrics")
        )
    else:
        page_df = make_df(
            spark, PAGES_SCHEMA, [(1, None, 200, None, f'{{"res":[{text}]}}')]
        )
        entries_df = parse_page_records(page_df).select(explode("metrics"))
    assert [value for _, value in values(entries_df)] == list(expected.values())


def test_large_map_with_duplicate_key_does_not_stall_task(spark):
    text = '{"metrics":{' + "".join(f'"k{i}":0.5,' for i in range(40_000)) + '"k7":1}}'
    start_time = time.monotonic()
    entries = dict(
        values(explode_map_entries(lines(spark, text)), "entry_key", "entry_value")
    )
    assert (len(entries), entries["k7"], entries["k39999"]) == (40_000, "1", "0.5")
    assert time.monotonic() - start_time < 20


def test_string_fields_coerce_any_json_value(spark):
    text = '{"query_id":17,"query_start_time_ms":5,"status":true,"query_text":{"b": [1, "é"]},"user_name":"\\u00e9\\n"}'
    parsed_df = parse_records(lines(spark, text), "line_text")
    assert values(parsed_df, "query_id", "status", "query_text", "user_name") == [
        ("17", "true", '{"b":[1,"é"]}', "é\n")
    ]


@pytest.mark.parametrize("through_a_load", [False, True])
def test_map_values_of_every_type_are_coerced_to_strings(spark, through_a_load):
    text = (
        f'{{{REQUIRED_FIELDS_JSON},"metrics":{{"int":-3,"big":123456789012345678901234567890,"half":1.50,"large":12345678.5,'
        '"small":0.00001,"quoted":"2.5E9","on":true,"none":null,"nested":{"z": 1, "a": [2, "x y"]},"k":1,"K":2,"k":3}}'
    )
    if through_a_load:
        entries_df = parse_records(lines(spark, text), "line_text").select(
            explode("metrics")
        )
    else:
        entries_df = explode_map_entries(lines(spark, text)).select(
            "entry_key", "entry_value"
        )
    assert values(entries_df) == [
        ("K", "2"),
        ("big", "123456789012345678901234567890"),
        ("half", "1.5"),
        ("int", "-3"),
        ("k", "3"),
        ("large", "12345678.5"),
        ("nested", '{"z":1,"a":[2,"x y"]}'),
        ("none", None),
        ("on", "true"),
        ("quoted", "2.5E9"),
        ("small", "0.00001"),
    ]


def test_type_inference_distinguishes_quoted_from_unquoted_values(spark):
    text = '{"a":"17","b":17,"c":1e2,"d":"true","e":false,"f":"{}","g":{},"h":[],"i":null," \\" j":"","k":1,"k":[]}'
    assert dict(
        values(lines(spark, text), explode(infer_field_types(col("line_text"))))
    ) == {
        **dict.fromkeys(["a", "d", "f", ' " j'], "string"),
        **{
            "b": "integer",
            "c": "fraction",
            "e": "boolean",
            "g": "object",
            "h": "array",
            "i": "null",
            "k": "array",
        },
    }
