"""Test the corpus queries' columns and compare their rows with the accompanying reference SQL."""

from pathlib import Path

import pytest

from querytrail.llm import queries
from tests.comparing import assert_matches_sql, connect

QUERIES_BY_NAME = {
    "near_duplicate_classes": queries.near_duplicate_classes,
    "nearest_vectors": queries.nearest_vectors,
    "url_rulings": queries.url_verdicts,
    "license_family_mentions": queries.license_findings,
    "unigram_scores": queries.language_model_scores,
}


@pytest.mark.parametrize("corpus", ["given", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_query_matches_reference_sql_on_shared_columns(spark, corpora, name, corpus):
    sql = Path(queries.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    sql_columns = connect(corpora[corpus]).sql(sql).columns
    assert_matches_sql(
        QUERIES_BY_NAME[name](spark, corpora[corpus]).select(*sql_columns),
        sql,
        corpora[corpus],
    )


def test_license_labels_include_family_and_specific_license(spark, corpora):
    row = queries.license_findings(spark, corpora["odd"]).filter("doc_id = 302").first()
    assert (row.base_labels, row.labels, row.score) == ("gpl,mit", "gpl,lgpl,mit", 1)
