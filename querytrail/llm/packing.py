"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

The plan's size depends only on the sequence length, not on the number of documents. Pieces are then assigned to the
planned slots by their rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from querytrail.llm.batches import to_utf8_buffer
from querytrail.llm.frames import (
    count_by_key,
    flat_map_slices,
    create_local_dataframe,
    stored,
    select_texts,
    with_rank,
)
from querytrail.llm.tokenizer import (
    ID_BYTES,
    BroadcastTokenizer,
    split_segments_batch,
    pack_token_ids,
)


class SlotRange(NamedTuple):
    """Slots for the pieces of a given ``length`` ranked from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    The pieces fill consecutive sequences, ``per_sequence`` at a time, starting at the same offset in each.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each document, append ``end_id``, and split those over ``capacity`` into full pieces and a remainder.

    Each piece has ``doc_id``, its index ``piece``, the ``start`` and ``length`` of its tokens in the document, and
    ``token_ids`` as little-endian uint32 values. A null or empty text yields only the end token, and long texts are not
    truncated. Every row is treated as a document, even with a null or duplicate ID. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = BroadcastTokenizer.from_file(docs.sparkSession, tokenizer_path)
    end_token = pack_token_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        segments = split_segments_batch(batch["text"])
        encoded, offsets = to_utf8_buffer(tokenizer.encoder().encode_each(segments))
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets[segments.bounds])
        ):
            ids = encoded[start:end] + end_token
            for piece_index, byte_offset in enumerate(range(0, len(ids), piece_bytes)):
                piece = ids[byte_offset : byte_offset + piece_bytes]
                yield doc_id, piece_index, piece_index * capacity, len(
                    piece
                ) // ID_BYTES, piece

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return flat_map_slices(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Pieces of equal length are
    assigned in a deterministic order based on ID and piece index, and duplicate rows each get their own slot. Empty
    input produces no sequences. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    input_df = pieces.drop("sequence_id", "offset")
    piece_key = struct("doc_id", "piece").alias("identity")
    rows = stored(
        input_df.select(col("length").cast("long"), piece_key, struct("*").alias("row"))
    )
    counts = count_by_key(
        rows.select(
            when(col("length").between(1, capacity), col("length")).alias("fit")
        ),
        "fit",
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_local_dataframe(
        pieces.sparkSession, plan_slots(counts, capacity), schema
    )
    slot_index = col("rank") - col("first_rank")
    return (
        with_rank(rows, "length", counts, "identity")
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset") + slot_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "token_ids", "doc_ids", "offsets")


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing for ``counts[length]`` pieces of each length.

    Identically filled sequences are tracked as runs. Each length adds at most two runs, so there are at most
    ``2 * capacity`` in total.
    """
    open_runs: list[tuple[int, int, int]] = []
    plan, next_sequence = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while remaining := counts[length] - rank:
            best_fit = bisect_left(open_runs, (length,))
            if best_fit < len(open_runs):
                free_space, run_start, run_size = open_runs.pop(best_fit)
            else:
                free_space = capacity
                run_start = next_sequence
                run_size = -(-remaining // (capacity // length))
                next_sequence += run_size
            per_sequence = min(free_space // length, remaining)
            num_filled = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_filled * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_filled * per_sequence
            insort(
                open_runs, (free_space - per_sequence * length, run_start, num_filled)
            )
            if num_filled < run_size:
                insort(
                    open_runs,
                    (free_space, run_start + num_filled, run_size - num_filled),
                )
    return plan
