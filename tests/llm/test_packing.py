"""Tests for sequence packing against a best-fit decreasing reference, and for round-tripping token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from querytrail.llm import queries
from querytrail.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
)
from querytrail.llm.tokenizer import pack_token_ids, resolve_tokenizer_path
from tests.builders import make_df, in_order, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def best_fit_bin_sizes(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    return sorted(bin_sizes)


def pieces_of(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, index, start, len(
                ids[start : start + capacity]
            ), pack_token_ids(ids[start : start + capacity])


def validate_bin_sizes(packed_df):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    return sorted(bin_sizes.values())


@pytest.mark.parametrize("seed", range(30))
def test_slot_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 12)), k=300
    )
    bin_sizes = Counter()
    for slots in plan_slots(Counter(lengths), capacity):
        for slot_index in range(slots.end_rank - slots.first_rank):
            bin_sizes[
                slots.first_sequence + slot_index // slots.per_sequence
            ] += slots.length
    assert sorted(bin_sizes.values()) == best_fit_bin_sizes(lengths, capacity)


def test_slot_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(1, 10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 20 * 4096
    )


@pytest.mark.parametrize("corpus", ["given", "odd", "empty"])
def test_manifest_lists_each_piece_once_and_matches_best_fit(
    spark, corpora, tokenizer_path, corpus
):
    rows = values(
        queries.read_table(spark, corpora[corpus], "documents"), "doc_id", "text"
    )
    expected = in_order(
        (*piece, zlib.crc32(ids))
        for *piece, ids in pieces_of(rows, tokenizer_path, 4096)
    )
    manifest_df = queries.packing_manifest(spark, corpora[corpus])
    assert (
        values(manifest_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert validate_bin_sizes(manifest_df) == best_fit_bin_sizes(
        [piece[3] for piece in expected], 4096
    )


def test_assembled_sequences_round_trip_edge_case_token_ids(spark, tokenizer_path):
    packed_df = pack_pieces(
        chunk_documents(
            documents(spark, EDGE_CASE_DOCUMENTS), tokenizer_path, 100, end_id=1
        ),
        100,
    )
    actual = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 100])
    ]
    expected = [
        (doc_id, ids)
        for doc_id, *_, ids in pieces_of(EDGE_CASE_DOCUMENTS, tokenizer_path, 100)
    ]
    assert in_order(actual) == in_order(expected)


def test_does_not_split_document_at_exact_capacity(spark, tokenizer_path):
    pieces_df = chunk_documents(
        documents(spark, [(1, "a " * 7), (2, "a " * 8)]), tokenizer_path, 8, end_id=1
    )
    assert values(pieces_df, "doc_id", "start", "length") == [
        (1, 0, 8),
        (2, 0, 8),
        (2, 8, 1),
    ]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 3 if doc_id % 10 else 1 + doc_id % 7) for doc_id in range(2000)]
    pieces_df = with_conflicting_columns(make_df(spark, PIECES_SCHEMA, rows))
    packed_df = pack_pieces(pieces_df, 10)
    assert validate_bin_sizes(packed_df) == best_fit_bin_sizes(
        [length for *_, length in rows], 10
    )
    assert values(packed_df) == values(pack_pieces(pieces_df.repartition(5), 10))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, 5), (2, 0, length)]), 10)
