"""Bulk aggregation and lookup of integer keys, for workloads where one Spark row per token would be too expensive.

A *part* is a row that holds a few megabytes of input. Its keys are deduplicated, hash-partitioned and sent as one
serialized message per shard. A shard receives each key at most once per part, however frequent the key is, which
prevents hot shards. Records are int64 matrices with one row per field, key fields first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, lit

from querytrail.llm.batches import lengths_to_offsets
from querytrail.llm.frames import map_groups, flat_map_rows, stored

_MESSAGE_SCHEMA = "table int, shard long, part long, payload binary"
_MAX_BATCH_MESSAGES = 2**16
_MAX_BATCH_BYTES = 4 * 2**20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TableLayout:
    """The number of shards, key fields and value fields in a table."""

    shards: int
    key_fields: int
    value_fields: int


@dataclass(frozen=True)
class ShardedTable:
    """``rows`` has one row per shard, with the shard id in ``part`` and its records, sorted by key, in ``payload``."""

    rows: DataFrame
    layout: TableLayout


def aggregate_to_shards(
    parts: DataFrame,
    extract_records: Callable[[bytes], np.ndarray],
    layout: TableLayout,
    finalize: Callable[[int, np.ndarray], np.ndarray] = lambda shard, sums: sums,
    summed_fields: int = 1,
) -> ShardedTable:
    """Sum the records of all parts by key, and store ``finalize(shard, sums)`` as each shard's values."""
    key_fields = layout.key_fields

    def pre_aggregate(part: tuple) -> Iterator[tuple]:
        sums = sum_by_key(extract_records(part.payload), key_fields)
        order, shards, offsets = _partition_keys_by_shard(
            sums[:key_fields], layout.shards
        )
        return zip(shards, serialize_records(sums.take(order, axis=1), offsets))

    def reduce_shard(messages: Iterator[tuple]) -> Iterator[tuple]:
        sums = np.empty((key_fields + summed_fields, 0), np.int64)
        for batch in _batch_messages(messages):
            sums = sum_by_key(
                np.hstack([sums, _deserialize_messages(batch, len(sums))[0]]),
                key_fields,
            )
        shard = batch[0].shard
        yield shard, *serialize_records(
            np.vstack([sums[:key_fields], finalize(shard, sums[key_fields:])])
        )

    messages = flat_map_rows(parts, pre_aggregate, "shard long, payload binary")
    return ShardedTable(
        stored(
            map_groups(
                messages, ["shard"], [], reduce_shard, "part long, payload binary"
            )
        ),
        layout,
    )


def map_with_lookups(
    parts: DataFrame,
    tables: Sequence[ShardedTable],
    extract_keys: Callable[[bytes], Iterable[np.ndarray]],
    finalize: Callable[
        [tuple, Callable[[Iterable[np.ndarray]], list[np.ndarray]]], Iterable[tuple]
    ],
    schema: str,
) -> DataFrame:
    """Look up each part's keys, given as one matrix per table, and then call ``finalize`` on the part.

    ``finalize`` also receives a function that maps the same key matrices to value matrices. Missing keys map to 0.
    """
    layouts = [table.layout for table in tables]

    def build_requests(part: tuple) -> Iterator[tuple]:
        for table_id, (keys, layout) in enumerate(
            zip(extract_keys(part.payload), layouts)
        ):
            keys, _ = distinct(keys)
            order, shards, offsets = _partition_keys_by_shard(keys, layout.shards)
            for shard, payload in zip(
                shards, serialize_records(keys.take(order, axis=1), offsets)
            ):
                yield table_id, shard, part.part, payload

    def handle_requests(messages: Iterator[tuple]) -> Iterator[tuple]:
        shard_rows = []
        for is_request, group in groupby(
            messages, lambda message: message.part is not None
        ):
            if not is_request:
                shard_rows = list(group)
                continue
            for batch in _batch_messages(group):
                layout = layouts[batch[0].table]
                records, _ = _deserialize_messages(
                    shard_rows, layout.key_fields + layout.value_fields
                )
                keys, offsets = _deserialize_messages(batch, layout.key_fields)
                for request, payload in zip(
                    batch, serialize_records(_lookup_values(records, keys), offsets)
                ):
                    yield request.table, request.shard, request.part, payload

    def finalize_part(messages: Iterator[tuple]) -> Iterable[tuple]:
        part = next(messages)
        responses = {
            table_id: list(group)
            for table_id, group in groupby(messages, attrgetter("table"))
        }

        def get_values(table_id: int, keys: np.ndarray) -> np.ndarray:
            keys, inverse = distinct(keys)
            positions = np.empty(keys.shape[1], np.int64)
            positions[_partition_keys_by_shard(keys, layouts[table_id].shards)[0]] = (
                np.arange(len(positions))
            )
            return _deserialize_messages(
                responses.get(table_id, []), layouts[table_id].value_fields
            )[0].take(positions[inverse], axis=1)

        return finalize(
            part,
            lambda all_keys: [
                get_values(table_id, keys) for table_id, keys in enumerate(all_keys)
            ],
        )

    messages = flat_map_rows(parts, build_requests, _MESSAGE_SCHEMA)
    for table_id, table in enumerate(tables):
        messages = messages.union(
            table.rows.select(lit(table_id), "part", lit(None), "payload")
        )
    responses = map_groups(
        messages,
        ["table", "shard"],
        [asc_nulls_first("part")],
        handle_requests,
        _MESSAGE_SCHEMA,
    )
    parts_and_responses = responses.union(
        parts.select(lit(None), lit(None), "part", "payload")
    )
    return map_groups(
        parts_and_responses,
        ["part"],
        [asc_nulls_first("table"), "shard"],
        finalize_part,
        schema,
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    order, is_group_start = _sort_and_group_keys(keys)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_group_start) - 1
    return keys.take(order.compress(is_group_start), axis=1), inverse


def sum_by_key(records: np.ndarray, key_fields: int) -> np.ndarray:
    """Group records by key and sum the remaining fields. The result is sorted by key."""
    order, is_group_start = _sort_and_group_keys(records[:key_fields])
    group_starts = np.flatnonzero(is_group_start)
    sums = np.add.reduceat(
        records[key_fields:].take(order, axis=1), group_starts, axis=1
    )
    return np.vstack([records[:key_fields].take(order[group_starts], axis=1), sums])


def serialize_records(
    records: np.ndarray, offsets: Sequence[int] | None = None
) -> list[bytes]:
    """Serialize records as one compressed payload per pair of adjacent ``offsets``, or a single payload by default.

    A payload starts with each field's width in bytes, followed by each field's byte planes: the first byte of every
    value, then the second, and so on. This makes sorted or small numbers form long runs that compress well.
    """
    widths = [
        -(-int(field.view(np.uint64).max(initial=1)).bit_length() // 8)
        for field in records
    ]
    planes = np.array(
        [
            plane
            for field, width in zip(records, widths)
            for plane in _to_byte_planes(field)[:width]
        ]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    ranges = pairwise([0, records.shape[1]] if offsets is None else offsets)
    return [
        compress(bytes(widths) + planes[:, start:end].tobytes())
        for start, end in ranges
    ]


def deserialize_records(payload: bytes, num_fields: int) -> np.ndarray:
    return _deserialize_payloads([payload], num_fields)[0]


def serialize_vectors(*vectors: np.ndarray) -> bytes:
    """Serialize variable-length vectors into one payload, each prefixed with its size in bytes."""
    payloads = [
        serialize_records(vector.astype(np.int64, copy=False)[None])[0]
        for vector in vectors
    ]
    return b"".join(len(payload).to_bytes(8) + payload for payload in payloads)


def deserialize_vectors(payload: bytes) -> Iterator[np.ndarray]:
    end = 0
    while end < len(payload):
        start = end + 8
        end = end + 8 + int.from_bytes(payload[end : end + 8])
        yield deserialize_records(payload[start:end], 1)[0]


def _to_byte_planes(field: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(field, "<i8").view(np.uint8).reshape(-1, 8).T


def _deserialize_payloads(
    payloads: Iterable[bytes], num_fields: int
) -> tuple[np.ndarray, list[int]]:
    """Return the concatenated records of all payloads and the offsets that delimit each payload's records."""
    buffers = list(map(zstandard.ZstdDecompressor().decompress, payloads))
    offsets = lengths_to_offsets(
        [(len(buffer) - num_fields) // sum(buffer[:num_fields]) for buffer in buffers]
    ).tolist()
    planes = np.zeros((num_fields, 8, offsets[-1]), np.uint8)
    widths = [0] * num_fields
    for buffer, (start, end) in zip(buffers, pairwise(offsets)):
        remaining = np.frombuffer(buffer, np.uint8, offset=num_fields).reshape(
            sum(buffer[:num_fields]), end - start
        )
        for field, width in enumerate(buffer[:num_fields]):
            planes[field, :width, start:end], remaining = (
                remaining[:width],
                remaining[width:],
            )
            widths[field] = max(widths[field], width)
    records = np.zeros((num_fields, offsets[-1]), "<i8")
    for field, width in enumerate(widths):
        for byte_index in range(width):
            _to_byte_planes(records[field])[byte_index] = planes[field, byte_index]
    return records, offsets


def _deserialize_messages(
    messages: Iterable[tuple], num_fields: int
) -> tuple[np.ndarray, list[int]]:
    return _deserialize_payloads((message.payload for message in messages), num_fields)


def _batch_messages(messages: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group messages into batches, flushing each once it reaches the byte or message limit."""
    batch, batch_bytes = [], 0
    for message in messages:
        batch.append(message)
        batch_bytes += len(message.payload)
        if batch_bytes >= _MAX_BATCH_BYTES or len(batch) == _MAX_BATCH_MESSAGES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _encode_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each key as a single integer, preserving sort order. Composite keys must be non-negative."""
    codes = keys[0]
    for field in keys[1:]:
        radix = int(field.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = distinct(codes[None])[1]
        codes = codes * radix + field
    return codes


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and a mask marking where each group of equal keys starts in that order.

    When a key and its index fit in one integer, sorting the packed values is several times faster than an argsort.
    """
    codes = _encode_keys(keys)
    order = np.arange(keys.shape[1])
    if (codes[1:] < codes[:-1]).any():
        index_bits = len(order).bit_length()
        if int(codes.view(np.uint64).max()).bit_length() + index_bits < 64:
            packed = np.sort(codes << index_bits | order)
            codes = packed >> index_bits
            order = packed & (2**index_bits - 1)
        else:
            order = np.argsort(codes)
            codes = codes[order]
    return order, np.concatenate(
        [np.ones(min(len(order), 1), bool), codes[1:] != codes[:-1]]
    )


def _partition_keys_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, list[int], list[int]]:
    """Hash-partition keys. Return the indices that group them by shard, the non-empty shards, and their offsets."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for field in keys:
        hashes ^= field.view(np.uint64)
        hashes *= _GOLDEN_RATIO
    shard_ids = ((hashes >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    _, is_group_start = _sort_and_group_keys(shard_ids[order][None])
    group_starts = np.flatnonzero(is_group_start)
    return (
        order,
        shard_ids[order[group_starts]].tolist(),
        [*group_starts.tolist(), len(order)],
    )


def _lookup_values(records: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the values of ``keys`` in sorted ``records``, returning zeros for missing keys."""
    if not records.size:
        return np.zeros((len(records) - len(keys), keys.shape[1]), np.int64)
    record_keys, lookup_keys = np.split(
        _encode_keys(np.hstack([records[: len(keys)], keys])), [records.shape[1]]
    )
    indices = np.minimum(
        np.searchsorted(record_keys, lookup_keys), len(record_keys) - 1
    )
    return records[len(keys) :].take(indices, axis=1) * (
        record_keys[indices] == lookup_keys
    )
