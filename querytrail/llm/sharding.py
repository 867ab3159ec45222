"""Balance shards by byte size using Karmarkar-Karp differencing, keeping each group of rows in one shard.

Differencing is sequential, so it runs in two phases. The few groups heavy enough to skew a task are assigned first.
The light groups are then hashed into lanes (buckets balanced in parallel). Each lane starts with its share of the
heavy groups' imbalance as an extra partial partition, so balancing every lane also balances the total.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from querytrail.llm.frames import (
    count_by_key,
    map_groups,
    create_local_dataframe,
    stored,
    with_rank,
)
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import temporary_folder

_GROUPS_PER_LANE_AND_SHARD = 64
_MAX_LANE_SHARDS = 100_000
_HEAVY_GROUPS_PER_LANE_AND_SHARD = 4
_GROUP_BATCH_SIZE = 50_000

Bin = tuple[int, list[int]]


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column
) -> DataFrame:
    """Add ``shard``, shared by all rows with the same ``group``, and ``slot``, contiguous from 0 within each shard.

    ``group`` should be a short key, such as a digest of the text; null is treated as a regular key. A null or negative
    ``size`` counts as 0. A group larger than the average shard is not split, and the rest is balanced across the other
    shards. Ties are broken by group key and slots are ordered by a hash of ``doc_id``, so the result is independent of
    the input partitioning. Duplicate rows each get a slot, and empty input gives empty output. Existing ``shard`` or
    ``slot`` columns are replaced.
    """
    if not 1 <= num_shards <= _MAX_LANE_SHARDS:
        raise ValueError(f"shards must be from 1 to {_MAX_LANE_SHARDS}")
    data_columns = df.drop("shard", "slot").columns
    row = struct(
        *[df[index] for index, name in enumerate(df.columns) if name in data_columns]
    )
    row_size = greatest(size.cast("long"), lit(0))
    with temporary_folder(df.sparkSession, "shards") as temp_dir:
        sized = stored(
            df.select(
                "doc_id", group.alias("group"), row_size.alias("size"), row.alias("row")
            ),
            temp_dir,
        )
        groups = stored(
            sized.groupBy("group").agg(F.sum("size").alias("size")), temp_dir
        )
        assigned = stored(
            join_lookup(
                sized, _assign_groups_to_shards(groups, num_shards), ["group"]
            ).select("doc_id", "row", "shard")
        )
    ranked = with_rank(assigned, "shard", count_by_key(assigned, "shard"), "doc_id")
    return ranked.select("row.*", "shard", col("rank").alias("slot"))


def write_shards(
    assigned: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Assign items to shards with the given initial ``loads``. Return each item's shard and the updated loads.

    Each item starts as its own partial partition, and the shards form one more. The two with the largest spread are
    merged, heaviest bin with lightest, until one remains. The sentinel member ``~s`` marks the bin of shard ``s``.
    Shards already above the load that the others can reach are excluded so that they do not distort the spreads.
    """
    eligible_shards = sorted(range(len(loads)), key=loads.__getitem__)
    total = sum(sizes) + sum(loads)
    while loads[eligible_shards[-1]] * len(eligible_shards) > total:
        total -= loads[eligible_shards.pop()]
    num_shards = len(eligible_shards)

    def make_heap_entry(entry_id: int, bins: list[Bin]) -> tuple[int, int, list[Bin]]:
        bins.sort(key=itemgetter(0), reverse=True)
        min_load = bins[-1][0] if len(bins) == num_shards else 0
        return min_load - bins[0][0], entry_id, bins

    heap = [make_heap_entry(item, [(size, [item])]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(-1, [(loads[shard], [~shard]) for shard in eligible_shards])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        _, entry_id, max_spread_bins = heapq.heappop(heap)
        heapq.heapreplace(
            heap,
            make_heap_entry(
                entry_id, _merge_partitions(max_spread_bins, heap[0][2], num_shards)
            ),
        )

    assignments = [0] * len(sizes)
    new_loads = list(loads)
    for load, members in heap[0][2]:
        sentinel, *items = sorted(members)
        new_loads[~sentinel] = load
        for item in items:
            assignments[item] = ~sentinel
    return assignments, new_loads


def _merge_partitions(
    first: list[Bin], second: list[Bin], num_shards: int
) -> list[Bin]:
    """Merge two partial partitions in opposite order. Both must be sorted by descending load and omit empty bins."""
    num_empty = num_shards - len(first)
    merged = second[:num_empty]
    for load, members in second[num_empty:]:
        other_load, other_members = first.pop()
        smaller, larger = sorted((members, other_members), key=len)
        larger.extend(smaller)
        merged.append((load + other_load, larger))
    return first + merged


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign each ``group`` a ``shard``. Each heavy group has over 1/400,000 of all bytes, which bounds their count."""
    num_groups, total_size = groups.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    num_lanes = max(
        1,
        min(
            num_groups // (num_shards * _GROUPS_PER_LANE_AND_SHARD),
            _MAX_LANE_SHARDS // num_shards,
        ),
    )
    is_heavy = col("size") > total_size // (
        num_lanes * num_shards * _HEAVY_GROUPS_PER_LANE_AND_SHARD
    )
    heavy_groups = groups.filter(is_heavy).orderBy(desc("size"), "group").collect()
    heavy_shards, heavy_loads = partition_by_differencing(
        [row.size for row in heavy_groups], [0] * num_shards
    )

    def balance_lane(rows: Iterator[tuple]) -> Iterator[tuple]:
        loads = None
        while batch := list(islice(rows, _GROUP_BATCH_SIZE)):
            loads = loads or [
                (load + batch[0].lane) // num_lanes for load in heavy_loads
            ]
            assignments, loads = partition_by_differencing(
                [row.size for row in batch], loads
            )
            yield from zip((row.group for row in batch), assignments)

    schema = f"group {groups.schema['group'].dataType.simpleString()}, shard int"
    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", pmod(xxhash64("group"), lit(num_lanes))
    )
    assigned = map_groups(
        light_groups, ["lane"], [desc("size"), "group"], balance_lane, schema
    )
    return assigned.union(
        create_local_dataframe(
            groups.sparkSession,
            zip((row.group for row in heavy_groups), heavy_shards),
            schema,
        )
    )
