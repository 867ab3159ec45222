"""What tasks do with Arrow batches: cut them to a size, split texts into words, and read or write rows."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
LOWERCASE_TABLE = bytes(range(256)).lower()


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``max_bytes`` of ``text``, which bounds a task's memory. A longer text stands alone."""
    for batch in _iter_with_memory_release(batches):
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        first = 0
        while first < batch.num_rows:
            end = max(
                first + 1,
                int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right"))
                - 1,
            )
            yield batch.slice(first, end - first)
            first = end


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as named tuples, converted about a slice's worth of bytes at a time."""
    for batch in _iter_with_memory_release(batches):
        row = namedtuple("Row", batch.schema.names)
        step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, step):
            yield from map(
                row._make,
                zip(
                    *[column.to_pylist() for column in batch.slice(first, step).columns]
                ),
            )


def iter_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Batches that end at ``max_rows``, or when their texts and bytes fill a slice."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(pending) == max_rows or size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*pending)), schema=schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs with these lengths begins, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of 64-bit columns, using the SplitMix64 finalizer."""
    state = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        state = state + column.view(np.uint64)
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, one after another, and the bounds of each text. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = LOWERCASE_TABLE
    ) -> TokenizedTexts:
        """Map each byte through ``translation``, then split at ASCII white space."""
        data, offsets = to_utf8_buffer(texts)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(translation))
        split = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        pieces = split.flatten().cast(pa.large_binary())
        is_word = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[split.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def _iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Workers outlive their tasks. So a task uses the system's allocator, which can give back all that is free."""
    usual_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from batches
    finally:
        pa.set_memory_pool(usual_pool)
        pa.system_memory_pool().release_unused()
        usual_pool.release_unused()
