"""Tests for detecting benchmark items and their variants in a corpus. The questions are synthetic."""

import pytest

from querytrail.llm import decontamination, queries
from querytrail.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tests.builders import make_df, in_order, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of flour and gives {m} {unit} of it to {b}. {c} then bakes bread with the rest. "
    "How many {unit} of flour does {a} use for the bread?"
)
QUESTION = QUESTION_TEMPLATE.format(
    a="Mara", b="Joel", c="Mara", n=12, m="2.5", unit="kg"
)
SHORT_QUESTION = "Which river flows through the old town of Velmora today?"
TABLE = " ".join(map(str, range(100, 120)))

CASES = {
    "verbatim": (QUESTION, True),
    "other case and spacing": (QUESTION.upper().replace(" ", " |\n "), True),
    "lower case": (QUESTION.lower(), True),
    "title case": (QUESTION.title(), True),
    "other values": (
        QUESTION_TEMPLATE.format(
            a="Ines", b="Tariq", c="Ines", n="1,200", m="three", unit="pounds"
        ),
        True,
    ),
    "names swapped": (
        QUESTION_TEMPLATE.format(a="Joel", b="Mara", c="Joel", n=12, m=1, unit="kg"),
        True,
    ),
    "one name becomes two": (
        QUESTION_TEMPLATE.format(a="Ines", b="Tariq", c="Olga", n=7, m=3, unit="cups"),
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format(a="Ines", b="Ines", c="Ines", n=7, m=3, unit="cups"),
        False,
    ),
    "thirteen words": (" ".join(QUESTION.split()[4:17]), True),
    "twelve words": (" ".join(QUESTION.split()[4:16]), False),
    "a short item whole": (SHORT_QUESTION.replace("Velmora", "Ostrand"), True),
    "a short item in part": (SHORT_QUESTION.removesuffix("today?"), False),
    "the same numbers": (TABLE, True),
    "other numbers": (TABLE.replace("1", "7"), False),
    "the same words in another order": (" ".join(sorted(QUESTION.split())), False),
}


def items(spark, *rows):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", list(rows))
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 9)}")
        for n, (text, _) in enumerate(CASES.values())
    ]
    report_df = build_contamination_report(
        documents(spark, rows),
        items(spark, (1, QUESTION), (2, SHORT_QUESTION), (3, TABLE)),
    )
    return dict(zip(CASES, values(report_df, "doc_id", "contaminated")))


@pytest.mark.parametrize("case", CASES)
def test_flags_variants_without_false_positives(verdicts, case):
    assert verdicts[case][1] == CASES[case][1]


def test_match_reports_position_and_substitutions(spark):
    docs_df = documents(
        spark, [(9, f"{generate_text(0, 5)} {CASES['other values'][0]}")]
    )
    (match,) = find_benchmark_matches(docs_df, items(spark, (1, QUESTION))).collect()
    assert (match.doc_id, match.item_id, match.first_word, match.matched_words) == (
        9,
        1,
        5,
        len(QUESTION.split()),
    )
    assert match.substitutions == [
        "<name> joel tariq",
        "<name> mara ines",
        "<number> 12 1,200",
        "<number> 2.5 three",
        "<unit> kg pounds",
    ]


def test_sample_corpus_matches_13_gram_overlap_reference(spark, corpora):
    def extract_ngrams(text):
        words = tokenize_words(text.lower(), r"[^\W\d_]+|\d+")
        return set(zip(*(words[shift:] for shift in range(13))))

    docs, benchmark = (
        values(queries.read_table(spark, corpora["given"], name))
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(text) for _, text in benchmark))
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text, *_ in docs
    ]
    assert (
        values(
            queries.benchmark_contamination(spark, corpora["given"]),
            "doc_id",
            "contaminated",
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked = [
        (20, f"{generate_text(0, 60_000)} {QUESTION}"),
        (None, QUESTION),
        *[(8, QUESTION)] * 2,
        (21, "So be it!"),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *leaked, (22, f"so be it {generate_text(0, 20)}")]
    )
    benchmark_df = items(
        spark,
        (None, QUESTION),
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "so be it"),
    )
    report_df = build_contamination_report(docs_df, benchmark_df)
    assert values(report_df, "doc_id") == values(docs_df, "doc_id")
    assert values(report_df.where("contaminated"), "doc_id", "n_leaks") == in_order(
        (doc_id, 1) for doc_id, _ in leaked
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id", "text")[
        :-1
    ] == in_order(EDGE_CASE_DOCUMENTS)


def test_handles_empty_tables(spark):
    assert (
        values(
            build_contamination_report(
                documents(spark, []), items(spark, (1, QUESTION))
            )
        )
        == []
    )
    assert values(
        build_contamination_report(documents(spark, [(1, QUESTION)]), items(spark))
    ) == [(1, False, 0, *[None] * 4)]


def test_plan_has_no_python_udfs_or_cross_joins(spark, corpora, monkeypatch):
    monkeypatch.setattr(decontamination, "stored", lambda df: df)
    plan = (
        queries.benchmark_contamination(spark, corpora["odd"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not [
        name
        for name in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if name in plan
    ]
