"""Executor-side helpers for the Jaccard join: shingle sets, bitmap signatures and comparisons within a tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from querytrail.llm.batches import TokenizedTexts, hash_rows, sorted_distinct

NUM_COUNTERS = 2**20
_MIN_BITMAP_BITS = 256


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = TokenizedTexts.of(texts)
    padding = shingle_words - 1
    starts = words.bounds + padding * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.owners()] = words.hashes()[
        words.codes
    ]
    shingles = hash_rows(
        padded[shift : shift + starts[-1]] for shift in range(shingle_words)
    ).view(np.int64)
    ends = starts[:-1] + np.maximum(words.counts - padding, words.counts > 0)
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def get_counter_indices(shingles: np.ndarray) -> np.ndarray:
    """Map each shingle to the counter used to estimate its frequency. Different shingles can share a counter."""
    return shingles & (NUM_COUNTERS - 1)


def rarest(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a set's rarest shingles for prefix filtering. The prefixes of any two similar sets share a shingle."""
    max_missing = (
        len(shingles)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )
    return shingles[
        np.argsort(frequencies[get_counter_indices(shingles)], kind="stable")[
            : max_missing + 1
        ]
    ]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit.

    The Hamming distance between two signatures is at most the size of their sets' symmetric difference. The width is a
    power of two with at least two bits per shingle, and can be XOR-folded to any smaller power of two.
    """
    num_bits = max(_MIN_BITMAP_BITS, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount((shingles >> 24) & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


class Tile:
    """Shingle sets to compare pairwise, either within one block or across two blocks."""

    def __init__(self, rows: Iterable[tuple], threshold: Fraction):
        self.rows = list({row.node: row for row in rows}.values())
        self.threshold = threshold
        first_row = self.rows[0]
        self.is_diagonal = first_row.left == first_row.right
        self.left_count = sum(row.block == first_row.left for row in self.rows)
        self.sizes = np.array([row.size for row in self.rows])
        self.at_home = np.array([row.at_home for row in self.rows])
        bitmaps = [np.frombuffer(row.bitmap, np.uint64) for row in self.rows]
        min_width = min(map(len, bitmaps))
        self.bitmaps = np.array(
            [
                np.bitwise_xor.reduce(signature.reshape(-1, min_width))
                for signature in bitmaps
            ]
        )

    def is_similar(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield left-block indices, each with the indices of the candidates that pass the size and bitmap filters."""
        for left in range(self.left_count - self.is_diagonal):
            start = left + 1 if self.is_diagonal else self.left_count
            sizes, size = self.sizes[start:], self.sizes[left]
            hamming_distances = np.bitwise_count(
                self.bitmaps[start:] ^ self.bitmaps[left]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = (
                sizes + size - np.maximum(hamming_distances, abs(sizes - size))
            ) // 2
            is_candidate = self.is_similar(max_overlap, sizes + size) & (
                self.at_home[start:] | self.at_home[left]
            )
            if is_candidate.any():
                yield left, start + np.flatnonzero(is_candidate)

    def suspects(self) -> list[tuple]:
        """Return the rows that appear in at least one candidate pair."""
        is_candidate = np.zeros(len(self.rows), bool)
        for left, candidates in self.candidates():
            is_candidate[left] = is_candidate[candidates] = True
        return [self.rows[index] for index in np.flatnonzero(is_candidate)]

    def links(self, shingle_words: int) -> Iterator[tuple[int, int, float]]:
        """Yield ``(smaller node, larger node, Jaccard similarity)`` for each pair that meets the threshold."""
        sets = self._sets(shingle_words)
        for left, candidates in self.candidates():
            for right in candidates:
                overlap = _intersection_size(sets[left], sets[right])
                size_sum = len(sets[left]) + len(sets[right])
                if self.is_similar(overlap, size_sum):
                    yield *sorted(
                        (self.rows[left].node, self.rows[right].node)
                    ), overlap / (size_sum - overlap)

    def merges(self, shingle_words: int) -> set[tuple[int, int]]:
        """Return ``(label, smallest label in its connected component)`` for each label that changes.

        Pairs that are already connected are not compared.
        """
        sets = self._sets(shingle_words)
        labels = np.array([row.label for row in self.rows])
        for left, candidates in self.candidates():
            while len(candidates := candidates[labels[candidates] != labels[left]]):
                right, candidates = candidates[0], candidates[1:]
                if self.is_similar(
                    _intersection_size(sets[left], sets[right]),
                    len(sets[left]) + len(sets[right]),
                ):
                    smaller, larger = sorted((labels[left], labels[right]))
                    labels[labels == larger] = smaller
        return {
            (row.label, label)
            for row, label in zip(self.rows, labels.tolist())
            if row.label != label
        }

    def _sets(self, shingle_words: int) -> list[np.ndarray]:
        return build_shingle_sets(
            pa.array([row.text for row in self.rows], pa.large_binary()), shingle_words
        )


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Count the values common to two sorted, deduplicated arrays."""
    return int(
        np.count_nonzero(
            second.take(np.searchsorted(second, first), mode="clip") == first
        )
    )
