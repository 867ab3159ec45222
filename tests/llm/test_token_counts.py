"""Test incremental token counts against a full re-encoding of the edited text."""

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from querytrail.llm.token_counts import apply_edits, count_tokens, with_edits
from querytrail.llm.tokenizer import (
    CachingEncoder,
    BroadcastTokenizer,
    split_segments_batch,
    pack_token_ids,
    split_segments,
    resolve_tokenizer_path,
)
from tests.builders import make_df, in_order, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]

# Fragments that change how adjacent text is split or normalized.
FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000'sÉßµΣİ1.,!\u0301漢😀",
    "\r\n",
    "<|endoftext|>",
]
FRAGMENTS += ["the", "re", "ll", " and"]


def generate_fuzz_text(rng, fragment_limit):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


def edits(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            "doc_id long, step int, start long, end long, replacement string",
            rows,
        )
    )


def make_token_counter(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_segmented_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encoder = CachingEncoder(tokenizer.to_str())
    texts = [generate_fuzz_text(rng, 30) for _ in range(5000)]
    segments = split_segments_batch(pa.array(texts))
    encoded_segments = encoder.encode_each(segments).to_pylist()
    for text, start, end in zip(texts, segments.bounds, segments.bounds[1:]):
        expected_ids = pack_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert "".join(split_segments(text)) == text
        assert (
            encoder.encode(split_segments(text))
            == b"".join(encoded_segments[start:end])
            == expected_ids
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_stay_exact_across_random_edits_and_parquet_round_trips(
    spark, tmp_path, name
):
    path = resolve_tokenizer_path(name)
    rng = random.Random(1)
    texts = {doc_id: generate_fuzz_text(rng, 150) for doc_id in range(300)}
    token_counter = make_token_counter(path)
    counts_df = count_tokens(documents(spark, list(texts.items())), path, leaf_words=2)
    for iteration in range(2):
        edit_rows = []
        for doc_id, step in [
            (doc_id, step) for doc_id in texts for step in range(doc_id % 8)
        ]:
            start = rng.randint(0, len(texts[doc_id]))
            end = start + rng.choice([0, 1, 3, 40, 999])
            replacement = generate_fuzz_text(rng, rng.choice([1, 3, 60]))
            texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][end:]
            edit_rows.append((doc_id, step, start, end, replacement))
        rng.shuffle(edit_rows)
        edited_df = apply_edits(
            with_edits(counts_df, edits(spark, edit_rows)), path, leaf_words=2
        )
        edited_df.write.parquet(f"{tmp_path}/{iteration}")
        counts_df = spark.read.parquet(f"{tmp_path}/{iteration}")
        assert values(counts_df, "doc_id", "text", "n_tokens") == [
            (doc_id, text, token_counter(text)) for doc_id, text in texts.items()
        ]


def test_editing_long_text_reencodes_only_nearby_characters(spark):
    path = resolve_tokenizer_path(TOKENIZERS[0])
    text = generate_text(0, 60_000)
    counts_df = count_tokens(documents(spark, [(1, text)]), path)
    (row,) = apply_edits(
        with_edits(counts_df, edits(spark, [(1, 0, 200_000, 200_003, "new words")])),
        path,
    ).collect()
    assert (row.n_tokens_before, row.n_tokens) == (
        make_token_counter(path)(text),
        make_token_counter(path)(row.text),
    )
    assert row.reencoded_chars < 400


def test_edits_handle_invalid_offsets_and_nulls(spark):
    path = resolve_tokenizer_path(TOKENIZERS[0])
    cases = {
        (-5, 1, "X"): "Xbc",
        (9, 99, "X"): "abcX",
        (2, 1, "X"): "abXc",
        (1, None, "X"): "aXbc",
        (0, 3, None): "",
    }
    cases |= {(None, 2, "X"): "abc"}
    counts_df = count_tokens(
        documents(
            spark, [*[(doc_id, "abc") for doc_id in range(len(cases))], (None, "abc")]
        ),
        path,
    )
    edits_df = edits(
        spark,
        [
            *[(doc_id, None, *edit) for doc_id, edit in enumerate(cases)],
            (None, 0, 0, 1, "X"),
        ],
    )
    edited_df = apply_edits(with_edits(counts_df, edits_df), path)
    assert values(edited_df, "doc_id", "text") == [
        (None, "abc"),
        *enumerate(cases.values()),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_edge_case_rows_support_token_counts_and_insertions(spark, rows):
    path = resolve_tokenizer_path(TOKENIZERS[0])
    token_counter = make_token_counter(path)
    counts_df = count_tokens(documents(spark, rows), path)
    edited_df = apply_edits(
        with_edits(counts_df, edits(spark, [(1, 0, 0, 0, "a b"), (1, 0, 0, 0, "a b")])),
        path,
    )
    expected = [
        (doc_id, token_counter(text), token_counter("a ba b" if doc_id == 1 else text))
        for doc_id, text in rows
    ]
    assert values(edited_df, "doc_id", "n_tokens_before", "n_tokens") == in_order(
        expected
    )


def test_rejects_tokenizer_with_prepend_normalizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZERS[0])).to_str()
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="pre-tokens"):
        BroadcastTokenizer.from_file(spark, str(tmp_path / "prefixing.json"))
