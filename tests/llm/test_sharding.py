"""Test Karmarkar-Karp sharding: load balancing, key co-location and slot assignment."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from querytrail.llm import queries
from querytrail.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.builders import make_df, in_order, values
from tests.llm.corpus import with_conflicting_columns


def run_assign_shards(spark, rows, num_shards, partitions=3):
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, key string, bytes long", rows)
    ).repartition(partitions)
    return assign_shards(df, num_shards, col("key"), col("bytes"))


def validate_shard_loads(sharded_df, key_col, size_col):
    """Assert that each key maps to one shard and slots are contiguous, then return the non-empty shards' sorted loads."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_key = {}
    for shard, slot, key, size in values(
        sharded_df, "shard", "slot", key_col, size_col
    ):
        assert shard_by_key.setdefault(key, shard) == shard
        loads[shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sorted(loads.values())


def test_two_shard_imbalance_matches_reference_differencing():
    rng = random.Random(0)
    for sizes in [[8, 7, 6, 5, 4], *[rng.sample(range(10**6), 40) for _ in range(20)]]:
        remaining = sorted(sizes)
        while len(remaining) > 1:
            remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
        assignments, loads = partition_by_differencing(sizes, [0, 0])
        assert abs(loads[0] - loads[1]) == remaining[0]
        assert loads[1] == sum(
            size for size, shard in zip(sizes, assignments) if shard == 1
        )


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(1).sample(range(10**6, 10**7), 1200)
    greedy_loads = [0] * 6
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_loads, greedy_loads[0] + size)
    _, loads = partition_by_differencing(sizes, [0] * 6)
    assert 10 * (max(loads) - min(loads)) < max(greedy_loads) - min(greedy_loads)


@pytest.mark.parametrize("copies", [300, 3000])
def test_shards_are_balanced_around_a_hot_key(spark, copies):
    rng = random.Random(2)
    rows = [(i, str(i), rng.randint(1, 1000)) for i in range(6000)]
    rows += [(-i, "copied", 500) for i in range(1, copies + 1)]
    sharded_df = run_assign_shards(spark, rows, 8)
    loads = validate_shard_loads(sharded_df, "key", "bytes")
    assert loads[-2] - loads[0] <= 30 and loads[-1] <= max(500 * copies, loads[0] + 30)
    assert values(sharded_df) == values(run_assign_shards(spark, rows, 8, partitions=7))


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_edge_case_rows_keep_their_columns_and_get_unique_slots(spark, shards):
    rows = [
        (1, None, 5),
        (2, None, 5),
        (3, "a", None),
        (4, "b", -7),
        (5, "c", 10),
        (5, "c", 10),
        (None, "d", 10),
    ]
    sharded_df = run_assign_shards(spark, rows, shards)
    assert values(sharded_df, "doc_id", "key", "bytes", "size") == in_order(
        (*row, "other") for row in rows
    )
    assert validate_shard_loads(sharded_df, "key", "bytes")[-3:] == (
        [40] if shards == 1 else [10, 10, 20]
    )


@pytest.mark.parametrize("corpus", ["given", "odd", "empty"])
def test_manifest_describes_every_document(spark, corpora, corpus):
    rows = values(
        queries.read_table(spark, corpora[corpus], "documents"), "doc_id", "text"
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    manifest_df = queries.shard_manifest(spark, corpora[corpus])
    expected = in_order(
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    )
    assert values(manifest_df.drop("shard", "slot")) == expected
    loads = validate_shard_loads(manifest_df, "text_crc32", "size")
    assert corpus != "given" or (len(loads) == 24 and loads[-1] < 1.001 * loads[0])


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = run_assign_shards(spark, [(i, str(i), 1) for i in range(40)], 4)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=6)
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == values(sharded_df)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
