"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from querytrail.llm.queries import read_table
from tests.builders import values


def test_each_stage_drops_only_expected_documents(spark, corpora, tmp_path):
    docs_df = read_table(spark, corpora["odd"], "documents").filter(
        "doc_id BETWEEN 100 AND 301"
    )
    dropped_ids_by_stage = [set(range(200, 220)), {*range(145, 160), 300}, {301}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs_df, corpora["odd"]).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert values(output_df, "doc_id") == [
            row for row in values(docs_df, "doc_id") if row[0] not in dropped_ids
        ]
        assert output_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.pack
        docs_df = output_df
    assert {"token_ids", "sequence_id", "offset"} <= set(docs_df.columns)


def test_run_applies_all_stages_to_edge_case_corpus(spark, corpora):
    packed_doc_ids = {
        doc_id
        for doc_id, in values(corpus_pipeline.run(spark, corpora["odd"]), "doc_id")
    }
    assert packed_doc_ids & set(range(100, 302)) == set(range(100, 145))


def test_run_returns_no_rows_for_empty_tables(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()
