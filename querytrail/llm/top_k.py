"""Exact top-k inner-product search by the three-phase uniform threshold algorithm (Cao and Wang, 2004).

A score is the sum of partial scores over m slices of the dimensions. For each bounded-size block of queries:

1. Each task selects its local top k rows per slice. The k-th highest score among those rows is a safe lower bound.
2. The lower bounds are broadcast. A row can only reach a bound if some partial score is at least bound / m, so tasks
   select the candidates at or above that uniform threshold.
3. Exact scores are computed for the candidates, and the per-task results are merged into the global top k.

All slices of a row are in the same task, so the last two phases share a scan, and a task emits at most k rows per query
even if all its rows tie. The searched vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    transform,
    when,
)

from querytrail.llm.frames import create_local_dataframe, stored

BLOCK_COMPONENTS = 2**21
_TILE_ROWS = 2048
_TILE_QUERIES = 256
_NO_SCORE = -(2**62)
_MAX_EXACT_DOUBLE = 2**52


def quantize(embedding: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null where that does not fit in a 64-bit integer."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_slices: int = 2,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring rows per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with the query's own id
    are excluded, and ties go to the smaller id. Shorter vectors are zero-padded. Duplicate rows are separate
    candidates, while queries are deduplicated by id, keeping the smallest vector. A row is dropped if its id,
    its vector or a component is null, or if its L2 norm reaches 2^31, beyond which scores overflow.
    """
    if k < 1 or num_slices < 1:
        raise ValueError("k and slices must be positive")
    spark = vectors.sparkSession
    vectors = stored(_filter_valid_vectors(vectors))
    queries = stored(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    dimensions = max(1, queries.agg(F.max(F.size("vector"))).first()[0] or 0)

    results = [
        create_local_dataframe(
            spark, [], "query_id long, rank int, vec_id long, score long"
        )
    ]
    for block in _iter_query_blocks(
        queries, max(1, block_components // max(dimensions, k))
    ):
        queries_bc = spark.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), _to_padded_matrix(block["vector"], dimensions))
        )
        bounds_bc = spark.sparkContext.broadcast(
            _compute_score_lower_bounds(vectors, queries_bc, k, num_slices)
        )
        results.append(
            stored(
                _select_top_k(
                    _score_candidates(vectors, queries_bc, bounds_bc, k, num_slices), k
                )
            )
        )
        queries_bc.destroy()
        bounds_bc.destroy()
    return reduce(DataFrame.union, results)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(isnotnull("vec_id") & (squared_norm < 2.0**62))


def _iter_query_blocks(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield the queries ordered by id, in blocks of at most ``size`` rows."""
    block = queries.orderBy("vec_id").limit(size).toArrow()
    while block.num_rows:
        yield block
        block = (
            queries.filter(col("vec_id") > block["vec_id"][-1].as_py())
            .orderBy("vec_id")
            .limit(size)
            .toArrow()
        )


def _compute_score_lower_bounds(
    vectors: DataFrame, queries_bc: Broadcast, k: int, num_slices: int
) -> np.ndarray:
    """Phase 1: compute a lower bound on each query's k-th highest score."""

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = _TopKBuffer(queries_bc.value[0], k)
        for tile in _iter_tiles(batches, *queries_bc.value, num_slices):
            tile_k = min(k, len(tile.row_ids))
            mask = np.zeros(tile.partial.shape, bool)
            np.put_along_axis(
                mask,
                np.argpartition(tile.partial, -tile_k)[..., -tile_k:],
                True,
                axis=-1,
            )
            buffer.offer(tile.queries, *tile.resolve(mask))
        return buffer.batches()

    candidates = vectors.mapInArrow(select_local_top_k, _TopKBuffer.COLUMNS)
    kth_scores = dict(
        _select_top_k(candidates, k)
        .filter(col("rank") == k)
        .select("query_id", "score")
        .collect()
    )
    return np.array(
        [
            kth_scores.get(query_id, _NO_SCORE)
            for query_id in queries_bc.value[0].tolist()
        ],
        np.int64,
    )


def _score_candidates(
    vectors: DataFrame,
    queries_bc: Broadcast,
    bounds_bc: Broadcast,
    k: int,
    num_slices: int,
) -> DataFrame:
    """Phases 2 and 3: return each task's top k rows among those that reach the uniform threshold in any slice."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _TopKBuffer(queries_bc.value[0], k)
        for tile in _iter_tiles(batches, *queries_bc.value, num_slices):
            bounds = bounds_bc.value[tile.queries]
            query_idx, row_ids, scores = tile.resolve(
                tile.partial >= -(-bounds[:, None] // num_slices)
            )
            meets_bound = scores >= bounds[query_idx]
            buffer.offer(
                tile.queries,
                query_idx[meets_bound],
                row_ids[meets_bound],
                scores[meets_bound],
            )
        return buffer.batches()

    return vectors.mapInArrow(score_partition, _TopKBuffer.COLUMNS)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _Tile:
    """The ``partial`` scores of a range of the block's queries against a row batch, indexed by slice, query and row."""

    def __init__(
        self,
        queries: slice,
        query_ids: np.ndarray,
        row_ids: np.ndarray,
        partial: np.ndarray,
    ):
        self.queries = queries
        self.query_ids = query_ids
        self.row_ids = row_ids
        self.partial = partial

    def resolve(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and total score of each pair selected in any slice, except self-matches."""
        query_idx, row_idx = np.nonzero(
            mask.any(axis=0) & (self.query_ids[:, None] != self.row_ids)
        )
        return (
            query_idx,
            self.row_ids[row_idx],
            self.partial[:, query_idx, row_idx].sum(axis=0),
        )


class _TopKBuffer:
    """Tracks the running top k rows per query within a task."""

    COLUMNS = "query_id long, vec_id long, score long"

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.by_stretch: dict[int, np.ndarray] = {}

    def offer(
        self,
        queries: slice,
        query_idx: np.ndarray,
        row_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        entries = np.hstack(
            [
                self.by_stretch.get(queries.start, np.empty((3, 0), np.int64)),
                [query_idx, row_ids, scores],
            ]
        )
        entries = entries[:, np.lexsort([entries[1], -entries[2], entries[0]])]
        rank = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        self.by_stretch[queries.start] = entries[:, rank < self.k]

    def batches(self) -> Iterator[pa.RecordBatch]:
        for offset, (query_idx, row_ids, scores) in self.by_stretch.items():
            yield pa.record_batch(
                {
                    "query_id": self.query_ids[offset + query_idx],
                    "vec_id": row_ids,
                    "score": scores,
                }
            )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    query_matrix: np.ndarray,
    num_slices: int,
) -> Iterator[_Tile]:
    """Split a task's work into tiles. Products use float64 where that is exact, and int64 otherwise."""
    max_query_norm = np.linalg.norm(query_matrix, axis=1).max()
    rows_per_tile = max(1, min(_TILE_ROWS, BLOCK_COMPONENTS // query_matrix.shape[1]))
    for rows in (
        batch.slice(i, rows_per_tile)
        for batch in batches
        for i in range(0, batch.num_rows, rows_per_tile)
    ):
        row_matrix = _to_padded_matrix(rows["vector"], query_matrix.shape[1])
        dtype = (
            np.float64
            if max_query_norm * np.linalg.norm(row_matrix, axis=1).max()
            < _MAX_EXACT_DOUBLE
            else np.int64
        )
        row_slices = np.array_split(row_matrix.T.astype(dtype), num_slices)
        for offset in range(0, len(query_matrix), _TILE_QUERIES):
            query_range = slice(offset, offset + _TILE_QUERIES)
            query_slices = np.array_split(
                query_matrix[query_range].astype(dtype), num_slices, axis=1
            )
            partial_scores = np.array(
                list(map(np.matmul, query_slices, row_slices)), np.int64
            )
            yield _Tile(
                query_range,
                query_ids[query_range],
                rows["vec_id"].to_numpy(),
                partial_scores,
            )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as zero-padded rows, truncated to ``dimensions`` as the rest would only be multiplied by zeros."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix
