"""Test top-k search against brute-force scoring with Python's arbitrary-precision integers."""

import random

import pytest

from querytrail.llm.top_k import quantize, top_k
from tests.builders import make_df, values
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(rows, query_rows, k):
    results = []
    for query_id, query in sorted(query_rows):
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def generate_random_vectors(count, dimensions, max_abs_value):
    rng = random.Random(max_abs_value)
    return [
        (
            vec_id,
            [rng.randint(-max_abs_value, max_abs_value) for _ in range(dimensions)],
        )
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(
    ("largest", "slices"), [(1, 3), (500, 2), (500, 1), (500, 9), (2**29, 2)]
)
def test_results_are_exact_with_many_ties_and_beyond_double_precision(
    spark, largest, slices
):
    rows = generate_random_vectors(600, 7, largest)
    assert values(
        top_k(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows[::2]), 5, slices
        )
    ) == brute_force_top_k(rows, rows[::2], 5)


def test_finds_best_match_that_is_not_top_ranked_in_any_slice(spark):
    rows = [(1, [10, -9]), (2, [-9, 10]), (3, [4, 4])]
    assert values(
        top_k(
            make_vectors_df(spark, rows).coalesce(1),
            make_vectors_df(spark, [(0, [1, 1])]),
            1,
        )
    ) == [(0, 1, 3, 8)]


def test_multiple_query_blocks_with_many_duplicate_vectors(spark):
    rows = [
        (vec_id, [3, 3, 3] if vec_id % 3 else vector)
        for vec_id, vector in generate_random_vectors(5000, 3, 4)
    ]
    result_df = top_k(
        make_vectors_df(spark, rows).coalesce(2),
        make_vectors_df(spark, rows[:25]),
        3,
        block_components=30,
    )
    assert values(result_df) == brute_force_top_k(rows, rows[:25], 3)


def test_handles_invalid_vectors_duplicate_ids_and_mixed_dimensions(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [-5]),
        (3, []),
        (4, [1, 1]),
        (4, [1, 1]),
        (5, [0, 2]),
        (5, [9, 9, 9, 9]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [9]), (6, None), (7, [9, None]), (8, [2**31])]
    )
    assert values(top_k(vectors_df, vectors_df, 10)) == brute_force_top_k(
        valid_rows, [*valid_rows[:4], valid_rows[5]], 10
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_result_is_empty_without_queries_or_candidates(spark, rows, asked):
    assert (
        values(top_k(make_vectors_df(spark, rows), make_vectors_df(spark, asked), 3))
        == []
    )


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    df = make_df(
        spark,
        "x array<float>",
        [([0.5, -0.0001, None, float("nan"), float("-inf"), 1e30],)],
    )
    assert values(df, quantize("x", 1024)) == [([512, -1, None, None, None, None],)]
