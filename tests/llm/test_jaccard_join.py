"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from querytrail.llm import jaccard_join
from querytrail.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from querytrail.llm.shingles import bitmap
from tests.builders import in_order, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    WORDS,
    documents,
    generate_text,
    tokenize_words,
)


def shingles(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(rows)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }


def brute_force_duplicate_classes(rows, width, threshold):
    clusters = [{index} for index in range(len(rows))]
    for a, b in brute_force_similar_pairs(rows, width, threshold):
        merged = clusters[a] | clusters[b]
        for index in merged:
            clusters[index] = merged
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]
    return in_order(
        (doc_id, len(shingles(text, width)), min_id)
        for (doc_id, text), min_id in zip(rows, min_ids)
    )


def generate_near_duplicates(seed):
    """Generate texts of varying lengths with variants above and below the thresholds, including chained variants."""
    rng, texts = random.Random(seed), []
    for length in [3, 6, 11, 23, 33, 47, 66, 92, 130, 400]:
        variants = [generate_text(rng.random(), length).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(3)] = rng.choices(
                    WORDS, k=rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(1000, 9999), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(4, 0.85, 128), (5, 0.8, 2), (1, 0.4, 5), (2, 1.0, 3)],
)
def test_clusters_match_brute_force(spark, width, threshold, block_sets):
    rows = generate_near_duplicates(width)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), width, threshold, block_sets
    )
    assert values(clusters_df) == brute_force_duplicate_classes(rows, width, threshold)


@pytest.mark.parametrize("block_sets", [128, 3])
def test_finds_all_similar_pairs_of_distinct_texts(spark, block_sets):
    rows = generate_near_duplicates(0)
    distinct = sorted(
        {text: (doc_id, text) for doc_id, text in sorted(rows, reverse=True)}.values()
    )
    expected = [
        (distinct[a][0], distinct[b][0], jaccard)
        for (a, b), jaccard in brute_force_similar_pairs(distinct, 5, 0.8).items()
    ]
    assert (
        values(find_similar_pairs(documents(spark, rows), block_sets=block_sets))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = list(
        enumerate(
            map(" ".join, [WORDS[:23], WORDS[:20], WORDS[30:53], WORDS[30:49]]), 1
        )
    )
    clusters_df = cluster_near_duplicates(documents(spark, rows), 4, 0.85)
    assert values(clusters_df) == [(1, 20, 1), (2, 17, 1), (3, 20, 3), (4, 16, 4)]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *EDGE_CASE_DOCUMENTS,
            (12, generate_text(11, 59_000)),
            (13, generate_text(10, 30)),
        ],
        [],
    ],
)
def test_assigns_cluster_to_every_edge_case_row(spark, rows):
    assert values(
        cluster_near_duplicates(documents(spark, rows))
    ) == brute_force_duplicate_classes(rows, 5, 0.8)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (13, generate_text(10, 31))])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for doc_id, in values(deduplicated_df, "doc_id")] == [
        None,
        -11,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        8,
        13,
    ]


def test_tiling_scales_linearly_for_large_duplicate_cluster(spark, monkeypatch):
    tile_row_counts = []
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, keys, *args):
        tile_row_counts.append(df.count() if "pivot" in keys else 0)
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    duplicates = [
        (doc_id, f"{generate_text(0, 60)} copy{doc_id}") for doc_id in range(2000)
    ]
    assert set(
        values(
            cluster_near_duplicates(documents(spark, duplicates), block_sets=8),
            "component_id",
        )
    ) == {(0,)}
    assert max(tile_row_counts) < 10 * len(duplicates)


def test_bitmap_hamming_distance_is_bounded_by_set_difference():
    rng = np.random.default_rng(0)
    for size in (1, 50, 700):
        shared, extra = rng.integers(-(2**63), 2**63 - 1, (2, size))
        first, second = (
            np.frombuffer(bitmap(hashes), np.uint64)
            for hashes in (shared, np.append(shared, extra))
        )
        folded = np.bitwise_xor.reduce(second.reshape(-1, len(first)))
        assert size // 2 < np.bitwise_count(first ^ folded).sum() <= size


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)
