"""Input data fixtures for the corpus queries. The edge-case corpus is synthetic."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, write_tables


def edge_case_tables() -> dict[str, tuple[str, list[tuple]]]:
    rng = random.Random(0)
    document_rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(100 + i, generate_text(i % 45, 120)) for i in range(60)],
        *[
            (200 + i, generate_text(i, 80).upper().replace(" ", "!! "))
            for i in range(20)
        ],
        (300, f"{generate_text(20, 120)} and a tail"),
        (301, f"{generate_text(301, 50)} {generate_text(500, 30)}"),
        (
            302,
            "MIT-license; the mit\nLICENSE, Apache licensé, GNU Lesser General Public License",
        ),
    ]
    vectors = [
        (25 * i, [rng.choice([-0.3, 0.0, 0.2004]) for _ in range(4)]) for i in range(40)
    ]
    invalid = [
        (1100, None),
        (1200, [0.1, None, 0.1, 0.1]),
        (1300, [float("nan")] * 4),
        (1301, [float("inf")] * 4),
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://A.Example.NET",
        "http://a.example.net/en/x?u=https://b.org/fr/",
        "http://notexample.net/en/",
        "http://net/#x",
        "http://example.com/DE/",
        "ftp://É.example.com/de/\n",
        "https://x.org?/fr/",
        "https://x.org/fr/",
    ]
    return {
        "documents": (
            "doc_id long, text string, lang string, score int",
            [(*row, "xx", 1) for row in document_rows],
        ),
        "labels": (
            "doc_id long, quality int",
            [*[(n, int(n < 200)) for n in range(100, 220)], (1, None), (None, 0)],
        ),
        "benchmark": (
            "item_id long, text string",
            [(1, generate_text(500, 30)), (2, None), (None, "")],
        ),
        "embeddings": ("vec_id long, embedding array<float>", vectors + invalid),
        "pages": (
            "page_id long, url string, html string",
            [(page_id, url, None) for page_id, url in enumerate(urls)],
        ),
    }


@pytest.fixture(scope="session")
def corpora(snapshots, tmp_path_factory) -> dict[str, str]:
    tables = edge_case_tables()
    empty_tables = {name: (schema, []) for name, (schema, _) in tables.items()}
    return {
        "given": str(snapshots["given"]),
        "odd": write_tables(tmp_path_factory.mktemp("odd-corpus"), **tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty-corpus"), **empty_tables),
    }
