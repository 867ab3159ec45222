"""Tests for clustering key recommendations. The SQL statements are synthetic, and some are deliberately truncated."""

import re

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import explode

from querytrail.operators.clauses import is_complete, normalize_statement
from querytrail.plans.lineage import clustering_key_advice
from querytrail.reports.clustering_keys import advise_clustering_keys
from querytrail.sources.snapshot import CATALOG_SCHEMA
from tests.builders import make_df, values

RUNS_SCHEMA = "status string, duration long, query_text string"
COLUMNS = {
    "t": ["k", "a", "b", "order id", "addr", "tags"],
    "u": ["k", "x", "größe"],
    "bare": [],
}

COLUMN_USAGE_CASES = {
    "SELECT b FROM {t} WHERE A = 'b' /* b */ AND `Order Id` > \"k\" ORDER BY k": {
        "t.a",
        "t.order id",
    },
    "SELECT 1 FROM {t} p LEFT JOIN {u} ON p.k = größe WHERE {u}.x > 1 AND addr.city = p.tags[0]": {
        *("t.k", "u.größe", "u.x", "t.addr", "t.tags")
    },
    "SELECT 1 FROM {t} JOIN {u} ON k = 1 WHERE nowhere = 2 AND u.a = 3": set(),
    "SELECT 1 FROM {t} WHERE a IN (SELECT x FROM {u} WHERE k > b) GROUP BY k HAVING k > 1": {
        "t.a",
        "u.k",
        "t.b",
    },
    "SELECT (SELECT max(x) FROM {u} s WHERE s.k = o.k) FROM {t} o": {"u.k", "t.k"},
    "SELECT 1 FROM (SELECT b AS a FROM {t} WHERE k = 1) s WHERE a = 1 AND s.a = 2": {
        "t.k"
    },
    "SELECT 1 FROM (SELECT * FROM (SELECT * FROM {t}) i) s JOIN {u} ON k = x": {"u.x"},
    "SELECT 1 FROM {t} JOIN (SELECT x FROM {u} WHERE a = 1) s ON k = x": {"t.k"},
    "WITH w (x) AS (SELECT k FROM {t}) INSERT INTO {t} SELECT 1 FROM w JOIN {u} ON x = k": {
        "u.k"
    },
    "SELECT 1 FROM {t} LATERAL VIEW explode(tags) v AS a WHERE a = 1 AND exists(addr, b -> b > k)": {
        "t.addr",
        "t.k",
    },
    "MERGE INTO {t} t USING {u} s ON t.k = x WHEN MATCHED AND a = 1 THEN UPDATE SET b = s.k": {
        "t.k",
        "u.x",
    },
    "UPDATE {t} SET a = k WHERE b = 1": {"t.b"},
    "DELETE FROM {t} WHERE b < 1": {"t.b"},
    "CREATE TABLE no.such.table AS SELECT 1 FROM {t} WHERE a = 1": set(),
    "SELECT 1 FROM {t} JOIN {bare} ON a = 1": set(),
    "SELECT 1 FROM {t} WHERE a = 'cut": set(),
    "WITH w AS (SELECT 1 FROM {t} WHERE a = 1)": set(),
}


def test_resolves_filter_and_join_columns(spark):
    case_tables = [
        {table: f"c.s{i}.{table}" for table in COLUMNS}
        for i in range(len(COLUMN_USAGE_CASES))
    ]
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [
            (1, names[table], COLUMNS[table])
            for names in case_tables
            for table in COLUMNS
        ],
    )
    runs_df = make_df(
        spark,
        RUNS_SCHEMA,
        [
            ("FINISHED", 1, sql.format(**names))
            for sql, names in zip(COLUMN_USAGE_CASES, case_tables)
        ],
    )
    actual = {sql: set() for sql in COLUMN_USAGE_CASES}
    for table_name, column in values(
        advise_clustering_keys(runs_df, catalog_df, 9), "table_name", "column_name"
    ):
        _, schema, table = table_name.split(".")
        actual[list(COLUMN_USAGE_CASES)[int(schema[1:])]].add(f"{table}.{column}")
    assert actual == COLUMN_USAGE_CASES


def test_ranks_columns_by_duration_then_statement_count_then_name(spark):
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [(2, "c.s.t", [*"abcde", None]), (1, "c.s.t", ["old"]), (3, None, None)],
    )
    runs = [
        (9, "e = 1 OR e = 2 OR old = 3"),
        (4, "d = 1"),
        (-1, "d = 2"),
        (None, "d = 2"),
        (4, "c = b AND a = 1"),
    ]
    rows = [
        ("FINISHED", duration, f"SELECT 1 FROM c.s.t WHERE {condition}")
        for duration, condition in runs
    ]
    rows += [("finished", 99, rows[-1][2]), ("FINISHED", 1, None)]
    assert values(
        advise_clustering_keys(make_df(spark, RUNS_SCHEMA, rows), catalog_df).drop(
            "table_name"
        )
    ) == [
        ("a", 3, 1, 4),
        ("b", 4, 1, 4),
        ("d", 2, 3, 4),
        ("e", 1, 1, 9),
    ]


def test_empty_input_returns_no_recommendations(spark):
    assert advise_clustering_keys(
        make_df(spark, RUNS_SCHEMA, []), make_df(spark, CATALOG_SCHEMA, [])
    ).isEmpty()


@pytest.mark.parametrize(
    "whole",
    [
        "SELECT a FROM t JOIN u ON t.k = u.k LEFT JOIN v ON f(x, 'a b') * 2 BETWEEN 1 AND 2 WHERE `b c` IS NOT NULL "
        "AND CASE WHEN a THEN b END GROUP BY a HAVING n > 1 UNION ALL SELECT * FROM w",
        "MERGE INTO t USING s ON t.k = s.k WHEN MATCHED AND s.a IS NULL THEN DELETE WHEN MATCHED THEN UPDATE SET "
        "t.a = s.a, b = 2 WHEN NOT MATCHED THEN INSERT (k, a) VALUES (s.k, s.a)",
        "MERGE INTO t USING s ON t.k = s.k WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
    ],
)
def test_statement_truncated_after_condition_is_complete_only_if_spark_parses_it(
    spark, whole
):
    def is_parseable(sql):
        try:
            return bool(spark._jsparkSession.sessionState().sqlParser().parsePlan(sql))
        except ParseException:
            return False

    prefixes = [
        (whole[: token.end()],)
        for token in re.finditer(r"\S+", whole)
        if token.end() > whole.index(" ON ") + 3
    ]
    results = values(
        make_df(spark, "text string", prefixes),
        "text",
        is_complete(normalize_statement("text")),
    )
    assert [
        sql for sql, complete in results if complete and not is_parseable(sql)
    ] == []
    false_negatives = [
        sql for sql, complete in results if is_parseable(sql) and not complete
    ]
    assert whole not in false_negatives and len(false_negatives) <= 1


def test_recommended_columns_exist_in_snapshot_catalog(spark, snapshots):
    advice_df = clustering_key_advice(spark, str(snapshots["given"]))
    catalog_df = spark.read.parquet(str(snapshots["given"] / "table_columns.parquet"))
    recommended = values(advice_df, "table_name", "column_name")
    assert recommended and set(recommended) <= set(
        values(catalog_df, "table_name", explode("column_names"))
    )
