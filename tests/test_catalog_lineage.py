"""Test catalog-aware column lineage using synthetic tables and statements."""

import pytest
from pyspark.sql.functions import spark_partition_id

from querytrail.operators import clauses
from querytrail.operators.catalog import get_current_columns
from querytrail.plans.lineage import catalog_column_lineage
from querytrail.reports.column_lineage import trace_columns
from querytrail.sources.snapshot import CATALOG_SCHEMA, Snapshot
from tests.builders import make_df, history, stored, values

SOURCES = [
    ("c.s.r", ["outdated"]),
    ("c.s.r", ["a", "B", None]),
    ("c.s.u", ["order id"]),
    ("c.s.m", ["z", "x", "more"]),
]
TARGET_COLUMNS = ["x", "y", "z"]

CASES = {
    "INSERT INTO {} SELECT b AS z, a + 1 AS x, 0 FROM c.s.r": {
        "x < r.b copied",
        "y < r.a computed",
    },
    "INSERT INTO {} BY NAME SELECT b AS z, a AS x, 0 AS y FROM c.s.r": {
        "z < r.b copied",
        "x < r.a copied",
    },
    "INSERT INTO {} (z, y, x) SELECT a, b, 0 FROM c.s.r": {
        "z < r.a copied",
        "y < r.b copied",
    },
    "INSERT OVERWRITE TABLE {} PARTITION (x = 'fixed') SELECT * FROM c.s.r": {
        "y < r.a copied",
        "z < r.b copied",
    },
    "INSERT INTO {} SELECT a AS z FROM c.s.r": {"z < r.a copied"},
    "INSERT INTO {} SELECT * FROM c.s.u JOIN c.s.r ON true": {
        "x < u.order id copied",
        "y < r.a copied",
        "z < r.b copied",
    },
    "INSERT INTO {} SELECT 0, r.*, 0 FROM c.s.r u JOIN c.s.u r ON true": {
        "y < u.order id copied"
    },
    "WITH w AS (SELECT 0 AS k, * FROM c.s.r) INSERT INTO {} SELECT DISTINCT * FROM (SELECT * FROM w)": {
        "y < r.a copied",
        "z < r.b copied",
    },
    "INSERT INTO {} SELECT * FROM c.s.r LATERAL VIEW explode(a) v AS e": {
        "x < r.a copied",
        "y < r.b copied",
        "z < r.a computed",
    },
    "CREATE TABLE {} AS SELECT * FROM c.s.u UNION ALL SELECT a FROM c.s.r": {
        "order id < u.order id copied",
        "order id < r.a copied",
    },
    "CREATE TABLE {} AS WITH w (p, q) AS (SELECT * FROM c.s.r) SELECT q FROM w": {
        "q < r.b copied"
    },
    "CREATE TABLE {} AS SELECT a, `Order id` AS o FROM c.s.r, c.s.u": {
        "a < r.a copied",
        "o < u.order id copied",
    },
    "CREATE TABLE {} AS SELECT outdated FROM c.s.r": {"outdated < .None unresolved"},
    "CREATE TABLE {} AS SELECT * FROM c.s.gone g WHERE g.k > 0": {
        "* < gone.* star",
        "k < gone.k star",
    },
    "MERGE INTO {} t USING c.s.m s ON t.x = s.x WHEN MATCHED THEN UPDATE SET *": {
        "x < m.x star",
        "z < m.z star",
    },
    "MERGE INTO {} t USING c.s.r s ON x = a WHEN MATCHED THEN UPDATE SET y = b": {
        "y < r.b copied"
    },
    "INSERT INTO {} SELECT a, b, a FROM (SELECT a, b FROM c.s": set(),
}


@pytest.fixture(scope="module")
def links(spark):
    targets = [f"c.s.t{i}" for i in range(len(CASES))]
    tables = [*SOURCES, *[(target, TARGET_COLUMNS) for target in targets], (None, None)]
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [(table_id, *table) for table_id, table in enumerate(tables)],
    )
    runs = [
        stored("q", "04-01", query_text=template.format(target))
        for template, target in zip(CASES, targets)
    ]
    return values(trace_columns(history(spark, *runs), catalog_df))


@pytest.mark.parametrize(("number", "text"), list(enumerate(CASES)))
def test_resolves_wildcard_positional_and_unqualified_columns(links, number, text):
    target_links = [link for link in links if link[0] == f"c.s.t{number}"]
    assert {
        f"{name} < {(table or '')[4:]}.{column} {derivation}"
        for _, name, table, column, derivation, *_ in target_links
    } == CASES[text]
    assert all(link[5] == 1 for link in target_links)


@pytest.mark.parametrize("snapshot", ["given", "empty"])
def test_most_columns_are_resolved_and_sources_match_catalog(
    spark, snapshots, snapshot
):
    data_dir = str(snapshots[snapshot])
    columns_by_table = dict(
        values(get_current_columns(Snapshot(spark, data_dir).catalog))
    )
    sources = values(
        catalog_column_lineage(spark, data_dir), "source_table", "source_column"
    )
    assert bool(sources) == (snapshot == "given")
    assert all(
        column in columns_by_table[table]
        for table, column in sources
        if table in columns_by_table
    )
    assert sources.count((None, None)) <= len(sources) / 20


def test_traces_all_statements_with_bounded_partition_sizes(spark, monkeypatch):
    statements_per_partition = []
    original_clause_items = clauses.clause_items

    def clause_items_spy(statements_df):
        items_df = original_clause_items(statements_df)
        partition_ids = [
            partition_id
            for partition_id, _ in set(
                values(items_df, spark_partition_id(), "statement")
            )
        ]
        statements_per_partition.extend(map(partition_ids.count, set(partition_ids)))
        return items_df

    targets = [f"c.s.t{i:02}" for i in range(80)]
    runs = [
        stored("q", "04-01", query_text=f"CREATE TABLE {target} AS SELECT a FROM c.s.r")
        for target in targets
    ]
    monkeypatch.setattr(clauses, "clause_items", clause_items_spy)
    monkeypatch.setattr(
        clauses, "MAX_TASK_CHARACTERS", 20 * len(runs[0]["query_text"]), raising=False
    )
    lineage_df = trace_columns(
        history(spark, *runs), make_df(spark, CATALOG_SCHEMA, [(1, "c.s.r", ["a"])])
    )
    assert values(lineage_df, "target_table", "source_column") == [
        (target, "a") for target in targets
    ]
    assert sum(statements_per_partition) == 80 and max(statements_per_partition) <= 35
