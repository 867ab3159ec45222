"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplication: identical texts become one node with its set size, bitmap and prefix (its rarest shingles).
2. Prefix filter: similar sets must share a prefix shingle, so a node is assigned only to the candidate groups of
   those shingles. Without this, the number of tiles in a size band would grow quadratically with the corpus.
3. Length filter and blocking: each candidate group is split into size bands, and each band into blocks of bounded
   size. A pair of blocks forms a tile.
4. Bitmap filter and verification: within a tile, the Hamming distance between two bitmaps gives an upper bound on
   the overlap of their sets. Texts are fetched only for nodes that remain in a candidate pair, and their sorted
   shingle arrays are intersected.

Texts are split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
A text with fewer words than a shingle forms a single shingle. A null text, or one without words, has an empty set and
matches nothing, not even its duplicates. Texts are never truncated, and the similarity threshold is inclusive.
Rows with null or duplicate ids are treated as regular documents. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from querytrail.folders import Folder
from querytrail.llm.batches import lengths_to_offsets, slices
from querytrail.llm.frames import (
    key_documents,
    map_groups,
    create_local_dataframe,
    stored,
    text_key,
    select_texts,
)
from querytrail.llm.shingles import (
    NUM_COUNTERS,
    Tile,
    bitmap,
    get_counter_indices,
    rarest,
    build_shingle_sets,
)
from querytrail.operators.graph import connected_components
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import temporary_folder

BLOCK_SETS = 256
_FIRST_PASS_SETS = 24
_BLOCK_SHINGLES = 2**19
_BANDS_PER_DOUBLING = 2
_COUNTER_CHUNKS = 256

_BAND_KEYS = ["pivot", "band"]
_TILE_KEYS = [*_BAND_KEYS, "left", "right"]
_PLACEMENT_SCHEMA = "pivot long, band long, left long, right long, block long, node long, label long, at_home boolean"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, or its own id if it has no matches.
    """
    components = _compute_components(docs, shingle_words, threshold, block_sets)
    joined = join_lookup(
        select_texts(docs).select("doc_id", text_key().alias("text_key")),
        components,
        ["text_key"],
    )
    component_id = when(isnull("size"), col("doc_id")).otherwise(col("leader.doc_id"))
    return joined.select(
        "doc_id",
        coalesce("size", lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    representatives = _compute_components(
        docs, shingle_words, threshold, BLOCK_SETS
    ).filter(col("text_key") == col("leader.text_key"))
    joined = (
        key_documents(docs)
        .dropDuplicates(["document"])
        .join(representatives, col("document") == col("leader"), "left")
    )
    has_words = coalesce(col("row.text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    return joined.filter(isnotnull("leader") | ~has_words).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return every similar pair of distinct texts as ``doc_id``, ``other_id`` and ``similarity``, smaller id first.

    Exact duplicates are represented by their smallest id. A cluster of near-duplicates produces quadratically many
    pairs, so prefer ``cluster_near_duplicates`` when only cluster membership is needed.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        join = _SimilarityJoin(docs, shingle_words, threshold, block_sets, folder)
        members = join.members.withColumns(
            {"label": col("node"), "probing": col("blocks")}
        )
        pairs = join.compare(
            members, Tile.links, "src long, dst long, similarity double"
        ).distinct()
        for endpoint in ("src", "dst"):
            ids = join.nodes.select(
                col("node").alias(endpoint), col("doc_id").alias(f"{endpoint}_id")
            )
            pairs = join_lookup(pairs, ids, [endpoint], "inner")
        ids = array_sort(array("src_id", "dst_id"))
        return stored(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")
        )


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return ``text_key``, ``size`` and the component representative's key (``leader``) per distinct non-blank text.

    Edges between already connected nodes are redundant. The first pass therefore compares one small block per band
    with all nodes in the band, which connects a large cluster of near-duplicates in linear time. The second pass
    compares only the nodes outside that cluster with the rest.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        join = _SimilarityJoin(
            docs, shingle_words, threshold, min(block_sets, _FIRST_PASS_SETS), folder
        )
        nodes = join.nodes.select(
            "node", "text_key", "doc_id", "size", col("node").alias("label")
        )
        nodes = join.relabel(
            nodes, join.members.withColumns({"label": col("node"), "probing": lit(1)})
        )
        remaining_members = join.members.filter("block > 0")
        if not remaining_members.isEmpty():
            labelled = join_lookup(
                remaining_members, nodes.select("node", "label"), ["node"]
            )
            nodes = join.relabel(nodes, join.unsettled(labelled, block_sets))
        doc_key = struct("doc_id", "text_key")
        representatives = nodes.groupBy("label").agg(
            min_by(doc_key, struct(isnull("doc_id"), doc_key)).alias("leader")
        )
        return stored(
            join_lookup(nodes, representatives, ["label"], "inner").select(
                "text_key", "size", "leader"
            )
        )


class _SimilarityJoin:
    """Similarity join state for one corpus: its materialized nodes and their size band assignments."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        block_sets: int,
        folder: Folder,
    ):
        if shingle_words < 1 or block_sets < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words and block_sets must be positive, and the threshold above 0 and at most 1"
            )
        self.texts = select_texts(docs).withColumn("text_key", text_key())
        self.width = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.folder = folder
        self.nodes = stored(
            _build_nodes(self.texts, self.width, self.threshold), folder
        )
        self.members = stored(self._members(block_sets), folder)
        self._fetched: DataFrame | None = None

    def compare(
        self,
        members: DataFrame,
        tile_func: Callable[[Tile, int], Iterable[tuple]],
        columns: str,
    ) -> DataFrame:
        """Apply ``tile_func`` to the tiles that pair each band's first ``probing`` blocks with all its ``blocks``."""
        threshold = self.threshold
        shingle_words = self.width
        num_paired_blocks = when(
            col("block") < col("probing"), col("blocks")
        ).otherwise(col("probing"))
        tile_coords = least("block", "other").alias("left"), greatest(
            "block", "other"
        ).alias("right")
        placements = members.withColumn(
            "other", explode(sequence(lit(0), num_paired_blocks - 1))
        )
        placements = placements.select(
            *_BAND_KEYS, *tile_coords, "block", "node", "label", "at_home"
        )
        num_placement_cols = len(placements.columns)

        def filter_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                row[:num_placement_cols] for row in Tile(rows, threshold).suspects()
            )

        with_signatures = join_lookup(
            placements, self.nodes.select("node", "size", "bitmap"), ["node"], "inner"
        )
        candidates = stored(
            map_groups(
                with_signatures,
                _TILE_KEYS,
                ["block"],
                filter_candidates,
                _PLACEMENT_SCHEMA,
            ),
            self.folder,
        )
        if candidates.isEmpty():
            return create_local_dataframe(members.sparkSession, [], columns)
        with_texts = join_lookup(
            candidates, self._with_texts(candidates), ["node"], "inner"
        )
        matches = map_groups(
            with_texts,
            _TILE_KEYS,
            ["block"],
            lambda rows: tile_func(Tile(rows, threshold), shingle_words),
            columns,
        )
        return stored(matches, self.folder)

    def relabel(self, nodes: DataFrame, members: DataFrame) -> DataFrame:
        """Assign a common ``label`` to ``nodes`` that are connected by matches in the tiles of ``members``."""
        edges = self.compare(members, Tile.merges, "src long, dst long")
        if edges.isEmpty():
            return nodes
        merged = join_lookup(
            nodes,
            connected_components(edges.distinct()).withColumnRenamed("node", "label"),
            ["label"],
        )
        return stored(
            merged.withColumn("label", coalesce("component", "label")).drop(
                "component"
            ),
            self.folder,
        )

    def unsettled(self, members: DataFrame, block_sets: int) -> DataFrame:
        """Reassign labelled members to blocks, dropping bands that contain only one component.

        Members outside their band's largest component go in the first blocks, and only those blocks probe.
        """
        members = stored(members, self.folder)
        component_sizes = members.groupBy(*_BAND_KEYS, "label").count()
        band_stats = component_sizes.groupBy(*_BAND_KEYS).agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            _required_block_count(F.max("count"), block_sets).alias("settled"),
            _required_block_count(F.sum("count") - F.max("count"), block_sets).alias(
                "probing"
            ),
        )
        member_hash = xxhash64("node", "block")
        block = when(
            col("label") == col("largest"),
            col("probing") + pmod(member_hash, "settled"),
        )
        return join_lookup(
            members, band_stats.filter("probing > 0"), _BAND_KEYS, "inner"
        ).withColumns(
            {
                "block": block.otherwise(pmod(member_hash, "probing")),
                "blocks": col("probing") + col("settled"),
            }
        )

    def _with_texts(self, candidates: DataFrame) -> DataFrame:
        """Return the nodes that this or a later comparison may need, with their texts.

        The result is cached so that the corpus is joined only once.
        """
        if self._fetched is None:
            required_ids = (
                candidates.select("node")
                .union(self.members.filter("block > 0").select("node"))
                .distinct()
            )
            nodes = stored(
                self.nodes.drop("rarest").join(required_ids, "node", "left_semi"),
                self.folder,
            )
            with_texts = join_lookup(self.texts, nodes, ["doc_id", "text_key"], "inner")
            self._fetched = stored(
                with_texts.select("node", "size", "bitmap", col("text").cast("binary")),
                self.folder,
            )
        return self._fetched

    def _members(self, block_sets: int) -> DataFrame:
        """Assign nodes to size bands and to one ``block`` of each band's ``blocks``, skipping single-node bands.

        Each prefix shingle maps to the candidate group of the smallest node with that shingle in its prefix (the
        ``pivot``), so the many shingles shared by two near-duplicates map to few groups. A node is assigned to the
        primary band for its size (``at_home``) and replicated to the bands of smaller sets that it could match.
        """
        postings = self.nodes.select("node", "size", explode("rarest").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("pivot"), count("*").alias("holders")
        )
        pivots = stored(
            shingle_stats.filter("holders > 1").drop("holders"), self.folder
        )
        group_members = (
            join_lookup(postings, pivots, ["shingle"], "inner")
            .select("pivot", "node", "size")
            .distinct()
        )
        min_match_size = greatest(
            floor(col("size") * self.threshold.numerator / self.threshold.denominator),
            lit(1),
        )
        primary_band = _size_band(col("size"))
        banded = group_members.withColumn(
            "band", explode(sequence(_size_band(min_match_size), primary_band))
        )
        banded = stored(
            banded.select(
                *_BAND_KEYS, "node", (col("band") == primary_band).alias("at_home")
            ),
            self.folder,
        )
        bands = banded.groupBy(*_BAND_KEYS).agg(
            count("*").alias("nodes"), F.max("at_home").alias("inhabited")
        )
        block_count = _required_block_count(col("nodes"), block_sets).alias("blocks")
        bands = bands.filter("nodes > 1 AND inhabited").select(*_BAND_KEYS, block_count)
        return join_lookup(banded, bands, _BAND_KEYS, "inner").withColumn(
            "block", pmod(xxhash64("node", *_BAND_KEYS), "blocks")
        )


def _required_block_count(node_count: Column, block_sets: int) -> Column:
    """Return the block count for ``node_count`` nodes in a band. Long texts get smaller blocks to bound tile memory."""
    block_capacity = ceil(
        _BLOCK_SHINGLES / F.pow(2.0, (col("band") + 1) / _BANDS_PER_DOUBLING)
    )
    return ceil(node_count / least(block_capacity, lit(block_sets)))


def _size_band(size: Column) -> Column:
    return floor(log2(size) * _BANDS_PER_DOUBLING)


def _build_nodes(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct non-blank text, with a unique ``node`` id and the text's smallest ``doc_id``."""
    frequency_ranks = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_ranks(texts, shingle_words)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            prefixes = [
                rarest(shingles, frequency_ranks.value, threshold)
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "size": list(map(len, shingle_sets)),
                    "bitmap": list(map(bitmap, shingle_sets)),
                    "rarest": pa.ListArray.from_arrays(
                        lengths_to_offsets(list(map(len, prefixes))),
                        np.concatenate(prefixes),
                    ),
                }
            )

    signatures = texts.mapInArrow(
        compute_signatures,
        "doc_id long, text_key binary, size long, bitmap binary, rarest array<long>",
    )
    signature_aggs = [first(name).alias(name) for name in ("size", "bitmap", "rarest")]
    deduplicated = (
        signatures.filter("size > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _estimate_frequency_ranks(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Count shingles in a fixed number of hash buckets and rank the buckets. Ranks affect performance, not results."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(
                get_counter_indices(
                    np.concatenate(build_shingle_sets(batch["text"], shingle_words))
                ),
                minlength=NUM_COUNTERS,
            )
        if counts.any():
            chunks = counts.astype(np.float32).reshape(_COUNTER_CHUNKS, -1)
            yield pa.record_batch(
                {
                    "chunk": np.arange(len(chunks)),
                    "counts": [chunk.tobytes() for chunk in chunks],
                }
            )

    def sum_partial_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros(NUM_COUNTERS // _COUNTER_CHUNKS)
        for row in rows:
            total += np.frombuffer(row.counts, np.float32)
        yield row.chunk, total.astype(np.float32).tobytes()

    schema = "chunk long, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_shingles, schema)
    totals = np.zeros(NUM_COUNTERS, np.float32)
    for chunk, counts in map_groups(
        partial_counts, ["chunk"], [], sum_partial_counts, schema
    ).collect():
        totals.reshape(_COUNTER_CHUNKS, -1)[chunk] = np.frombuffer(counts, np.float32)
    ranks = np.empty(NUM_COUNTERS, np.uint16)
    ranks[np.argsort(totals, kind="stable")] = (
        np.arange(NUM_COUNTERS) * 2**16 // NUM_COUNTERS
    )
    return ranks
