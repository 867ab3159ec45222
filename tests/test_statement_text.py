"""Tests for parsing SQL statements and error messages. All test inputs are synthetic."""

import itertools
import time

import pytest
from pyspark.sql.functions import col

from querytrail.functions.sql_text import masked_shape, normalized_shape, table_names
from querytrail.plans import lineage, statements
from querytrail.reports.column_lineage import trace_columns
from querytrail.reports.failures import error_templates
from querytrail.reports.lineage import table_lineage_edges
from querytrail.sources.snapshot import Snapshot
from tests.builders import at, make_df, history, stored, values


def apply_to_texts(spark, column_func, texts):
    return dict(
        values(
            make_df(spark, "text string", [(text,) for text in texts]),
            "text",
            column_func("text"),
        )
    )


def test_normalized_shapes(spark):
    expected = {
        "SELECT 'a -- b' /* it's */ ,\t'o''mur' -- don't\nFROM T1": "select ? from t1",
        "x IN (1, 2.5 ,'a','b') AND t0.c_1 > .5": "x in (?) and t0.c_1 > .?",
        "'a'/**/'b' 'open": "?? 'open",
        "É İ /* open": "É İ /* open",
        "/*/ 'a' /**/ */* 'b' -- c": "*/* ?",
        "'/*' /* x */ /*/ 'a' /* -- c": "? /*/ ? /*",
        "a-1/2": "a-?/?",
        " -- only a comment": "",
    }
    assert apply_to_texts(spark, normalized_shape, expected) == expected


def test_masked_shape_preserves_case_and_whitespace(spark):
    assert list(
        apply_to_texts(spark, masked_shape, ["Sel  t1 'a''9' 2.5 '7"]).values()
    ) == ["Sel  t? ?? ?.? '?"]


def test_table_names_match_only_after_whole_keywords(spark):
    text = "MERGE INTO `A`.`b`.c USING\n\t d.e.f.g xfrom no.no.no from no.no (from h.i.j) FROMk.l.m"
    assert apply_to_texts(spark, table_names, [text])[text] == [
        "a.b.c",
        "d.e.f",
        "h.i.j",
    ]


def test_long_statements_are_parsed_without_truncation(spark):
    numbers = ", ".join(["17"] * 100_000)
    quotes = "''" * 100_000
    spaces = " " * 200_000
    text = f"SELECT 1 WHERE x IN ({numbers}) AND y = '{quotes}' {spaces} FROM a.b.c"
    assert (
        apply_to_texts(spark, normalized_shape, [text])[text]
        == "select ? where x in (?) and y = ? from a.b.c"
    )
    assert apply_to_texts(spark, table_names, [text])[text] == ["a.b.c"]


def test_many_unclosed_comments_do_not_stall_task(spark):
    text = "/**/" + "/* " * 100_000 + "'last' -- gone"
    start_time = time.monotonic()
    assert (
        apply_to_texts(spark, normalized_shape, [text])[text] == "/* " * 100_000 + "?"
    )
    assert time.monotonic() - start_time < 20


COLUMN_CASES = {
    "INSERT INTO {} SELECT p.a, sum(q.b) AS total, count(*) n FROM c.s.p p JOIN c.s.q AS q ON p.k = q.k GROUP BY 1": {
        "a < p.a copied",
        "total < q.b computed",
    },
    "insert overwrite table {} (x, y) select distinct coalesce(a, b, 'c, d') , e from c.s.r where f > 1": {
        "x < r.a computed",
        "x < r.b computed",
        "y < r.e copied",
    },
    "CREATE TABLE {} AS SELECT CASE WHEN a IS NULL THEN CAST(b AS int) END AS x, extract(day FROM d) y FROM c.s.r": {
        "x < r.a computed",
        "x < r.b computed",
        "y < r.d computed",
    },
    "CREATE OR REPLACE TABLE {} AS SELECT a AS x FROM c.s.r UNION ALL SELECT b FROM c.s.u ORDER BY 1;": {
        "x < r.a copied",
        "x < u.b copied",
    },
    "CREATE TABLE {} AS (SELECT a FROM c.s.r)": {"a < r.a copied"},
    "CREATE TABLE {} AS WITH w AS (SELECT a AS x FROM c.s.r) SELECT x AS y FROM w": {
        "y < r.a copied"
    },
    "INSERT INTO {} SELECT o.x FROM (SELECT i.y * 2 AS x, i.z FROM (SELECT a AS y, b AS z FROM c.s.r) i) o": {
        "x < r.a computed"
    },
    "WITH one AS (SELECT * FROM c.s.r), two AS (SELECT a AS x FROM one) INSERT INTO {} SELECT * FROM two": {
        "x < r.a copied"
    },
    "WITH RECURSIVE up AS (SELECT a FROM c.s.r UNION SELECT a FROM up) INSERT INTO {} SELECT a FROM up": {
        "a < r.a copied"
    },
    "INSERT INTO {} SELECT (SELECT max(b) FROM c.s.u) AS x, 'a' AS y FROM c.s.r -- , z": {
        "x < u.b computed"
    },
    "UPDATE {} t SET x = t.y + 1, z = 'fixed' WHERE k = 2": {"x < SELF.y computed"},
    "MERGE INTO {} t USING c.s.r s ON t.k = s.k WHEN MATCHED AND s.gone THEN DELETE WHEN MATCHED THEN UPDATE SET "
    "t.x = s.a WHEN NOT MATCHED THEN INSERT (k, y) VALUES (s.k, nvl(s.b, s.d))": {
        "x < r.a copied",
        "k < r.k copied",
        "y < r.b computed",
        "y < r.d computed",
    },
    "MERGE INTO {} t USING `c`.`s`.`q` s ON t.k = s.k WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *": {
        "* < q.* star",
        "b < q.b star",
        "k < q.k star",
    },
    "INSERT INTO {} SELECT s.addr.city AS city, addr.zip FROM c.s.r s": {
        "city < r.addr computed",
        "zip < r.addr computed",
    },
    "INSERT INTO {} SELECT `Order id` AS oid, r.`from` `it's` FROM c.s.r": {
        "oid < r.order id copied",
        "it's < r.from copied",
    },
    "INSERT INTO {} SELECT substring(name FROM 2 FOR k) AS n, tags[0] t FROM c.s.r": {
        "n < r.name computed",
        "n < r.k computed",
        "t < r.tags computed",
    },
    "INSERT INTO {} SELECT x AS y FROM c.s.r LATERAL VIEW explode(tags) v AS x": {
        "y < r.tags computed"
    },
    "INSERT INTO {} SELECT w.z FROM c.s.r LATERAL VIEW posexplode(r.m) v AS p, m LATERAL VIEW explode(m) w AS z": {
        "z < r.m computed"
    },
    "INSERT INTO {} SELECT transform(arr, e -> e + 1) x, zip_with(a, a, (p, q) -> p.f * q) y FROM c.s.r": {
        "x < r.arr computed",
        "y < r.a computed",
    },
    'INSERT INTO {} SELECT "hello" AS g, k FROM (SELECT "it\'s" AS k FROM c.s.r)': set(),
    "INSERT INTO {} PARTITION (d) (k, v) SELECT a, b FROM c.s.r": {
        "k < r.a copied",
        "v < r.b copied",
    },
    "INSERT INTO {} WITH w (x, y) AS (SELECT a AS y, b FROM c.s.r) SELECT y FROM w": {
        "y < r.b copied"
    },
    "INSERT INTO {} SELECT i.lost FROM (SELECT a FROM c.s.r) i": {
        "lost < .None unresolved"
    },
    "INSERT INTO {} VALUES (1, 'a')": set(),
    "SELECT a FROM {}": set(),
    "INSERT INTO {} SELECT )) ((": set(),
}


@pytest.fixture(scope="module")
def column_links(spark):
    texts = [text.format(f"c.s.t{number}") for number, text in enumerate(COLUMN_CASES)]
    rows = [
        stored("q", start, query_text=text)
        for text in texts
        for start in ("04-01", "04-02")
    ]
    failed_row = stored("q", "04-03", "FAILED", query_text=texts[0])
    return values(
        trace_columns(history(spark, *rows, failed_row, stored("no text", "04-01")))
    )


@pytest.mark.parametrize(("number", "text"), list(enumerate(COLUMN_CASES)))
def test_column_lineage(column_links, number, text):
    edges = [edge for edge in column_links if edge[0] == f"c.s.t{number}"]
    actual = {
        f"{name} < {(table or '')[4:]}.{column} {edge_type}"
        for _, name, table, column, edge_type, *_ in edges
    }
    assert actual == {edge.replace("SELF", f"t{number}") for edge in COLUMN_CASES[text]}
    assert all(edge[5:] == (2, at("04-02")) for edge in edges)


def test_column_lineage_handles_long_identifiers_and_select_lists(spark):
    names = ["x" * 150_000, *[f"c{number}" for number in range(5000)]]
    row = stored(
        "q",
        "04-01",
        query_text=f"INSERT INTO c.s.t SELECT {', '.join(names)} FROM c.s.r",
    )
    assert values(trace_columns(history(spark, row)), "source_column") == sorted(
        (name,) for name in names
    )


def test_column_lineage_is_consistent_with_table_lineage_on_snapshot(spark, snapshots):
    insert_merge_df = Snapshot(spark, str(snapshots["given"])).history.filter(
        col("statement_type").isin("INSERT", "MERGE")
    )
    column_edges = set(
        values(trace_columns(insert_merge_df), "source_table", "target_table")
    )
    table_edges = set(values(table_lineage_edges(insert_merge_df)))
    assert {edge for edge in column_edges if edge[0] != edge[1]} <= table_edges
    assert {target for _, target in table_edges} <= {
        target for _, target in column_edges
    }


def test_error_templates_recover_message_patterns(spark):
    words = ["tier", "grade", "stage", "carrier"]
    missing_column = "[NO_COLUMN_2] No column {} in {} (line {})."
    stack_trace = "\n\tat engine.Step.run(Step:1)" * 2000 + "\n\t... 12 more"
    expected = {
        **{
            missing_column.format(word, "c.s.t", 7): missing_column.format(
                "<*>", "<*>", "<*>"
            )
            for word in words
        },
        **{
            f"User {a} may not read {b} today": "User <*> may not read <*> today"
            for a, b in itertools.pairwise(words)
        },
        "User limits were reached just now": "User limits were reached just now",
        "Connection was refused": "Connection was refused",
        "Connection was reset": "Connection was reset",
        f"  Lost worker-12.cluster.example{stack_trace}\nCaused by: timeout": "Lost <*> Caused by: timeout",
        "Can't cast 'o''mur' at /data/in/part-1": "Can't cast <*> at <*>",
        "": "",
        None: "",
    }
    rows = [
        stored(str(number), "04-01", "FAILED", error_message=text)
        for number, text in enumerate(expected)
    ]
    result_df = error_templates(
        history(spark, *rows, stored("fine", "04-01", error_message="Waiting"))
    )
    templates = list(expected.values())
    assert values(
        result_df, col("query_id").cast("int"), "template", "template_failures"
    ) == [
        (number, template, templates.count(template))
        for number, template in enumerate(templates)
    ]


@pytest.mark.parametrize("snapshot", ["given", "odd", "empty"])
def test_all_failed_queries_map_to_small_set_of_templates(spark, snapshots, snapshot):
    data_dir = str(snapshots[snapshot])
    assignments = values(
        statements.error_message_templates(spark, data_dir), "query_id", "template"
    )
    failed_ids = values(
        Snapshot(spark, data_dir).history.filter(col("status") == "FAILED"), "query_id"
    )
    assert [(query_id,) for query_id, _ in assignments] == failed_ids
    assert len({template for _, template in assignments}) <= 20


@pytest.mark.parametrize("snapshot", ["odd", "empty"])
def test_column_lineage_populates_source_and_target_on_unusual_input(
    spark, snapshots, snapshot
):
    assert all(
        all(edge[:5])
        for edge in values(lineage.column_lineage(spark, str(snapshots[snapshot])))
    )
