"""Tests for license detection. All text other than the license wording is synthetic."""

import pytest

from querytrail.llm.license_templates import NOTICES, TEMPLATES, Template
from querytrail.llm.licenses import scan_licenses
from tests.builders import in_order, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIT, BSD_3 = (
    next(notice.text for notice in NOTICES if notice.label == label)
    for label in ("mit", "bsd-3-clause")
)

CASES = {
    "in a comment": (MIT.upper().replace("\n", "\n * "), {"mit"}),
    "words added": (MIT.replace("any person", "any natural or legal person"), {"mit"}),
    "the rarest words left out": (
        MIT.replace("merge, publish, distribute, sublicense,", "share"),
        {"mit"},
    ),
    "a key phrase changed": (
        MIT.replace("without restriction", "with one restriction"),
        set(),
    ),
    "only the key phrases": (
        f"Permission is hereby granted {generate_text(0, 23)} without restriction",
        set(),
    ),
    "the words out of place": (
        MIT.replace("free of charge", generate_text(0, 30)),
        set(),
    ),
    "a holder's name filled in": (
        BSD_3.replace("the copyright holder", "Example Works"),
        {"bsd-3-clause"},
    ),
    "a clause missing": (BSD_3.partition("Neither")[0], {"bsd-2-clause"}),
    "a longer name around a shorter": (
        "the GNU Lesser General Public License, version 3",
        {"lgpl-3.0"},
    ),
    "two licences": (
        "CC BY-NC-SA 4.0; code: SPDX-License-Identifier: MPL-2.0",
        {"cc-by-nc-sa-4.0", "mpl-2.0"},
    ),
    "parts of words": ("submit license, mit licensed, mit licenseé", set()),
}


def get_best_matches(spark, texts):
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {text} {generate_text(0, 5)}")
        for doc_id, text in enumerate(texts)
    ]
    results = sorted(scan_licenses(documents(spark, rows)).collect())
    return [[match for match in row.matches if not match.outweighed] for row in results]


def test_each_template_matches_fully_and_outranks_similar_templates(spark):
    for template, (match,) in zip(
        TEMPLATES,
        get_best_matches(spark, [template.text for template in TEMPLATES]),
        strict=True,
    ):
        end_word = 20 + len(tokenize_words(template.text, WORD_PATTERN))
        assert (match.label, match.first_word, match.end_word, match.coverage) == (
            template.label,
            20,
            end_word,
            1,
        )


def test_classifies_modified_license_texts(spark):
    best_matches = get_best_matches(spark, [text for text, _ in CASES.values()])
    assert {
        case: {match.label for match in matches}
        for case, matches in zip(CASES, best_matches)
    } == {case: labels for case, (_, labels) in CASES.items()}


def test_missing_rare_word_lowers_coverage_more_than_common_word(spark):
    template = Template("own", "key one two three four five common rare", ("key",))
    rows = [
        (0, template.text.replace("rare", "x")),
        (1, template.text.replace("common", "x")),
        *[(2, "common")] * 50,
    ]
    without_rare, without_common, *_ = sorted(
        scan_licenses(documents(spark, rows), [template]).collect()
    )
    assert without_rare.matches[0].coverage < without_common.matches[0].coverage < 1


def test_matches_do_not_span_documents(spark):
    rows = [(1, "under the MIT"), (2, "License"), (3, MIT[:120]), (4, MIT[120:])]
    assert not any(
        row.matches
        for row in scan_licenses(documents(spark, rows).coalesce(1)).collect()
    )


def test_finds_all_mentions_in_long_document(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, f"{generate_text(0, 58)} MIT license " * 1000)])
    ).collect()
    assert [match.first_word for match in row.matches] == list(range(58, 60_000, 60))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_counts_words_in_edge_case_documents(spark, rows):
    expected = in_order(
        (doc_id, len(tokenize_words(text, WORD_PATTERN)), []) for doc_id, text in rows
    )
    assert values(scan_licenses(documents(spark, rows))) == expected


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="elsewhere"):
        scan_licenses(
            documents(spark, []), [Template("own", "some words", ("elsewhere",))]
        )
