"""Test how many times the clustering key advisor scans clause items. The statements are synthetic."""

import pytest

from querytrail.reports.clustering_keys import advise_clustering_keys
from querytrail.sources.snapshot import CATALOG_SCHEMA
from tests.builders import make_df, values
from tests.counters import rows_read

RUNS_SCHEMA = "status string, duration long, query_text string"


@pytest.mark.parametrize("depth", [1, 3])
def test_subquery_depth_does_not_add_full_scans_of_clause_items(spark, depth):
    wide_query = (
        f"SELECT {', '.join(f'c{i}' for i in range(2000))} FROM c.s.t WHERE a = 1"
    )
    nested_query = "SELECT * FROM c.s.u WHERE x = b"
    for _ in range(depth):
        nested_query = f"SELECT * FROM ({nested_query}) s"
    runs_df = make_df(
        spark,
        RUNS_SCHEMA,
        [
            ("FINISHED", 1, wide_query),
            ("FINISHED", 2, f"SELECT 1 FROM c.s.t WHERE EXISTS ({nested_query})"),
        ],
    )
    catalog_df = make_df(
        spark, CATALOG_SCHEMA, [(1, "c.s.t", ["a", "b"]), (2, "c.s.u", ["x"])]
    )
    with rows_read(spark) as read_counts:
        recommendations = values(advise_clustering_keys(runs_df, catalog_df))
    assert recommendations == [
        ("c.s.t", "a", 2, 1, 1),
        ("c.s.t", "b", 1, 1, 2),
        ("c.s.u", "x", 1, 1, 2),
    ]
    assert sum(read_counts) // 2000 == 5


def test_handles_nulls_duplicates_and_unusual_identifiers(spark):
    wildcard_query = "WITH w AS (SELECT * FROM c.s.t WHERE `#1` = 1) SELECT * FROM w JOIN c.s.u ON a = x AND k = 1"
    query_texts = [
        wildcard_query,
        wildcard_query,
        None,
        "",
        "where",
        "SELECT a FROM #2147483647 JOIN c.s.t ON a = 1",
    ]
    runs_df = make_df(
        spark,
        RUNS_SCHEMA,
        [
            *[("FINISHED", 3, text) for text in query_texts],
            ("FINISHED", None, wildcard_query),
            (None,) * 3,
        ],
    )
    tables = [
        (1, "c.s.t", ["k", "a", "#1"]),
        (2, "c.s.u", ["k", None, "x"]),
        (3, None, ["a"]),
        (4, "c.s.v", None),
    ]
    recommendations = values(
        advise_clustering_keys(runs_df, make_df(spark, CATALOG_SCHEMA, tables + tables))
    )
    assert recommendations == [
        ("c.s.t", "#1", 1, 3, 6),
        ("c.s.t", "a", 2, 1, 3),
        ("c.s.u", "x", 1, 3, 6),
    ]
