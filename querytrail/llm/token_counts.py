"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has two segment trees over leaves of whole pre-tokens: one sums characters and the other tokens. An edit
locates the affected leaves in the character tree, re-encodes only those, and updates their ancestors. The trees are
columns alongside the text, so a counted corpus is an ordinary table that can be stored and edited repeatedly.

Null text is treated as empty and has no tokens, and long text is not truncated. Every row is counted, including those
with null or duplicate ids. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, make_valid_utf8, struct

from querytrail.llm.batches import lengths_to_offsets, to_utf8_buffer
from querytrail.llm.frames import flat_map_rows, flat_map_slices, select_texts
from querytrail.llm.tokenizer import (
    ID_BYTES,
    CachingEncoder,
    BroadcastTokenizer,
    split_segments_batch,
    split_segments,
)
from querytrail.operators.lookup import join_lookup

LEAF_WORDS = 32

_TOKEN_COUNT_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_words: int = LEAF_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and the segment trees ``char_sums`` and ``token_sums``."""
    tokenizer = BroadcastTokenizer.from_file(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = split_segments_batch(batch["text"])
        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        )
        offsets = np.array(
            [
                char_offsets,
                to_utf8_buffer(tokenizer.encoder().encode_each(words))[1] // ID_BYTES,
            ]
        )
        for doc, (start, end) in zip(batch.to_pylist(), pairwise(words.bounds)):
            char_counts, token_counts = np.diff(
                offsets[:, [*range(start, end, leaf_words), end]]
            ).tolist()
            yield doc["doc_id"], doc["text"], sum(token_counts), _build_segment_tree(
                char_counts
            ), _build_segment_tree(token_counts)

    return flat_map_slices(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        count_batch_tokens,
        _TOKEN_COUNT_SCHEMA,
    )


def with_edits(counted_docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from a table of ``doc_id``, ``step``, ``start``, ``end`` and ``replacement``.

    Each document's edits are sorted by ``step``, with ties broken by the other fields. Duplicate rows are each applied.
    """
    sorted_edits = array_sort(
        collect_list(struct("step", "start", "end", "replacement"))
    ).alias("edits")
    return join_lookup(
        counted_docs.drop("edits"),
        edits.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(sorted_edits),
        ["doc_id"],
    )


def apply_edits(
    counted_docs: DataFrame, tokenizer_path: str, leaf_words: int = LEAF_WORDS
) -> DataFrame:
    """Apply each row's ``edits`` array and return the columns of ``count_tokens`` plus edit metrics.

    The metrics are ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``. Each edit substitutes ``replacement`` for
    the zero-based character range ``[start, end)`` in the text produced by the preceding edits. Out-of-range offsets
    are clamped to the text. An ``end`` that is null or before ``start`` inserts, a null replacement deletes, and an
    edit that is null or has a null start is skipped.
    """
    tokenizer = BroadcastTokenizer.from_file(counted_docs.sparkSession, tokenizer_path)

    def edit_document(doc: tuple) -> Iterator[tuple]:
        tree = TokenCountTree(
            doc.text, doc.char_sums, doc.token_sums, tokenizer.encoder(), leaf_words
        )
        edits = [edit for edit in doc.edits or [] if edit and edit["start"] is not None]
        reencoded_chars = sum(
            tree.replace(edit["start"], edit["end"] or 0, edit["replacement"] or "")
            for edit in edits
        )
        counts = tree.token_sums[1], tree.char_sums, tree.token_sums
        yield doc.doc_id, "".join(tree.leaves), *counts, doc.n_tokens, len(
            edits
        ), reencoded_chars

    docs = counted_docs.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", "edits"
    )
    return flat_map_rows(
        docs,
        edit_document,
        f"{_TOKEN_COUNT_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long",
    )


class TokenCountTree:
    """A text indexed by character and token segment trees. Node 1 is the root; node i has children 2i and 2i + 1."""

    def __init__(
        self,
        text: str,
        char_sums: list[int],
        token_sums: list[int],
        encoder: CachingEncoder,
        leaf_words: int,
    ):
        self.char_sums = char_sums
        self.token_sums = token_sums
        self.encoder = encoder
        self.leaf_words = leaf_words
        offsets = list(accumulate(char_sums[len(char_sums) // 2 :], initial=0))
        self.leaves = [text[start:end] for start, end in zip(offsets, offsets[1:])]

    def replace(self, start: int, end: int, replacement: str) -> int:
        """Apply one edit and return the number of characters re-encoded.

        The re-encoded region spans from the leaf with the character before the edit to the leaf with the one after it.
        Its first and last characters are therefore unchanged, so its boundaries remain pre-token boundaries.
        """
        length = self.char_sums[1]
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, _ = self._leaf_at(max(min(end, length - 1), 0))
        old_region = "".join(self.leaves[first : last + 1])
        new_region = (
            old_region[: start - region_start]
            + replacement
            + old_region[end - region_start :]
        )

        words = split_segments(new_region)
        num_leaves = last - first + 1
        if len(words) > 2 * self.leaf_words * num_leaves:
            self._regrow(
                first, last, *_encode_leaves(words, self.leaf_words, self.encoder)
            )
        else:
            leaves, token_counts = _encode_leaves(
                words, max(1, -(-len(words) // num_leaves)), self.encoder
            )
            for leaf, text, count in zip(
                range(first, last + 1),
                leaves + [""] * num_leaves,
                token_counts + [0] * num_leaves,
            ):
                self.leaves[leaf] = text
                _set_leaf(self.char_sums, leaf, len(text))
                _set_leaf(self.token_sums, leaf, count)
        return len(new_region)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``offset``."""
        node, node_start = 1, 0
        while node < len(self.leaves):
            node *= 2
            if node_start + self.char_sums[node] <= offset:
                node_start += self.char_sums[node]
                node += 1
        return node - len(self.leaves), node_start

    def _regrow(
        self, first: int, last: int, leaves: list[str], token_counts: list[int]
    ) -> None:
        """Rebuild both trees to fit a large insertion, reusing the counts of unaffected leaves."""
        leaf_entries = list(zip(self.leaves, self.token_sums[len(self.leaves) :]))
        leaf_entries[first : last + 1] = zip(leaves, token_counts)
        leaves, token_counts = map(
            list, zip(*[(text, count) for text, count in leaf_entries if text])
        )
        self.char_sums, self.token_sums = _build_segment_tree(
            list(map(len, leaves))
        ), _build_segment_tree(token_counts)
        self.leaves = leaves + [""] * (len(self.char_sums) // 2 - len(leaves))


def _encode_leaves(
    words: list[str], leaf_words: int, encoder: CachingEncoder
) -> tuple[list[str], list[int]]:
    leaves = [
        words[start : start + leaf_words] for start in range(0, len(words), leaf_words)
    ]
    return list(map("".join, leaves)), [
        len(encoder.encode(leaf)) // ID_BYTES for leaf in leaves
    ]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set_leaf(tree: list[int], leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2
