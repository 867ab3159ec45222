"""Test the quality ranker's held-out accuracy and edge cases. Low-quality texts are deliberately corrupted."""

import numpy as np
import pytest

from querytrail.llm import queries
from querytrail.llm.quality import (
    drop_low_quality,
    fit_labels,
    fit_preferences,
    score_quality,
)
from tests.builders import make_df, in_order, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, quality int"
HIGH_QUALITY_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 50 + doc_id)) for doc_id in range(100, 160)
]
LOW_QUALITY_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
    for doc_id in range(200, 220)
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, LABELS_SCHEMA, rows))


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in (HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS)[::2]
    ]
    return fit_labels(
        documents(spark, HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS),
        make_labels_df(spark, [*labels, *labels[:3], (101, None), (None, 0)]),
    )


def test_held_out_predictions_meet_per_class_recall_thresholds(spark, corpora):
    scored_df = queries.quality_scores(spark, corpora["given"])
    assert scored_df.filter(
        "NOT score BETWEEN 0 AND 1 OR predicted != int(score >= 0.3)"
    ).isEmpty()
    labels_df = queries.read_table(spark, corpora["given"], "labels")
    predictions = values(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label, min_recall in [(0, 0.9), (1, 0.98)]:
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in predictions
                    if quality == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, corpora, tmp_path):
    scores = values(queries.quality_scores(spark, corpora["odd"]))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    docs, labels = (
        values(queries.read_table(spark, corpora["odd"], name))
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (doc_id, int(not quality) if doc_id in held_out_ids else quality)
        for doc_id, quality in labels
    ]
    data_dir = write_tables(
        tmp_path,
        documents=(DOCUMENTS_SCHEMA, [row[:2] for row in docs]),
        labels=(LABELS_SCHEMA, flipped_labels),
    )
    assert (
        flipped_labels != labels
        and values(queries.quality_scores(spark, data_dir)) == scores
    )


def test_fitted_quantile_drops_low_quality_documents_and_preserves_columns(
    spark, ranker
):
    docs_df = documents(spark, HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS)
    filtered_df = drop_low_quality(docs_df, ranker)
    assert (
        filtered_df.columns == docs_df.columns
        and values(filtered_df, "doc_id", "text") == HIGH_QUALITY_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("share", "accepted"), [(0, 10), (0.1, 9), (0.5, 9), (0.9, 1), (1, 0)]
)
def test_rejection_fraction_is_not_exceeded_and_ties_are_not_split(
    spark, ranker, share, accepted
):
    mixed_quality_text = f"{LOW_QUALITY_DOCUMENTS[0][1]} {HIGH_QUALITY_DOCUMENTS[0][1]}"
    rows = [
        LOW_QUALITY_DOCUMENTS[0],
        *[(doc_id, mixed_quality_text) for doc_id in range(8)],
        HIGH_QUALITY_DOCUMENTS[0],
    ]
    assert (
        score_quality(documents(spark, rows), ranker, share).filter("accepted").count()
        == accepted
    )


def test_word_preferences_generalize_to_unseen_texts(spark):
    pairs = [
        (f"{generate_text(n, 20)} thanks", f"{generate_text(-n, 20)} whatev")
        for n in range(1, 300)
    ]
    ranker = fit_preferences(
        make_df(spark, "better string, worse string", [*pairs, (None, ""), ("a", "a")])
    )
    unseen_df = documents(
        spark,
        [(0, f"{generate_text(0, 20)} whatev"), (1, f"{generate_text(0, 20)} thanks")],
    )
    (_, worse_score), (_, better_score) = values(
        score_quality(unseen_df, ranker), "doc_id", "score"
    )
    assert better_score > worse_score


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_every_edge_case_row_is_scored_by_text_only(spark, ranker, rows):
    scores = values(score_quality(documents(spark, rows), ranker), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in in_order(rows)]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores).get(1) == dict(scores).get(2)


def test_scoring_does_not_truncate_long_text(spark, ranker):
    long_text = generate_text(1, 60_000)
    scored_df = score_quality(
        documents(spark, [(0, long_text), (1, long_text + " ###" * 9000)]), ranker
    )
    (_, clean_strength), (_, corrupted_strength) = values(
        scored_df, "doc_id", "strength"
    )
    assert corrupted_strength < clean_strength


@pytest.mark.parametrize("labels", [[], [(100, 1)], [(200, 0)]])
def test_no_documents_are_rejected_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS)
    assert drop_low_quality(
        docs_df, fit_labels(docs_df, make_labels_df(spark, labels))
    ).count() == len(HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS)


def test_training_sample_size_is_bounded(spark):
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < 200))
            for doc_id, _ in HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS
        ],
    )
    ranker = fit_labels(
        documents(spark, (HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS) * 2),
        labels_df,
        max_labelled=30,
    )
    assert len(ranker.better) + len(ranker.worse) == 30
