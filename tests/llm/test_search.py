import numpy as np
import pytest

from counthouse.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    compute_sign_codes,
)
from counthouse.llm.nearest_neighbours import (
    MISS_PROBABILITY,
    NUM_PROJECTIONS,
    COLLISION_WINDOW,
    CollisionIndex,
    find_nearest_neighbours,
    compute_recall,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import make_vectors_df, with_clashing_columns

CODE_SCHEMA = "vec_id bigint, code binary"


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_neighbours_have_exact_scores_and_at_least_90_percent_recall(
    spark, spread_of_lengths
):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3000, 32)) * rng.lognormal(0, spread_of_lengths, (3000, 1))
    ).astype("f4")
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, k=10, rows_per_shard=2000
    )
    actual = collect_sorted_rows(neighbours_df)

    scores = points.astype("f8") @ points.astype("f8").T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], rel=1e-12
    )
    expected_recall = len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(ground_truth)
    assert (
        compute_recall(neighbours_df, vectors_df, queries_df, k=10)
        == expected_recall
        >= 0.9
    )


def test_collision_counting_limits_candidates_to_roughly_one_cluster():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 64)), 50, axis=0) + rng.normal(
        0, 0.2, (5000, 64)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    candidates, _ = CollisionIndex(
        points, NUM_PROJECTIONS, MISS_PROBABILITY, seed=0
    ).search(points[0], 10)
    assert 10 <= len(candidates) <= 100


@pytest.mark.parametrize("radius", [0.01, 0.9, 1.2, 50])
def test_bitmap_collision_counting_matches_naive_loop(radius):
    points = np.random.default_rng(4).normal(size=(1000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = CollisionIndex(points, NUM_PROJECTIONS, MISS_PROBABILITY, seed=0)
    projected = index.directions[:, :-1] @ points.T
    counts = np.zeros(len(points), int)
    for values, starts in zip(projected, index.page_starts, strict=True):
        first, last = (
            np.searchsorted(
                starts,
                values[0] + np.array([-1, 1]) * COLLISION_WINDOW * radius,
                "right",
            )
            - 1
        )
        pages = values.argsort().argsort() // 16
        counts += (first <= pages) & (pages <= last)
    assert (
        index._collides_often(projected[:, 0], radius) == (counts >= index.threshold)
    ).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 0]),
        (3, [3, 9]),
        (4, [3, 9]),
        (5, [1, 0, 0]),
        (None, [9, 9]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3, 3.0),
        (1, 2, 4, 3.0),
        (1, 3, 2, -2.0),
    ]


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, 0.3] * 7) for vec_id in range(500)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (1, 400)"), k=3, rows_per_shard=100
    )
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (1, 3),
        (400, 0),
        (400, 1),
        (400, 2),
    ]


def test_nearest_codes_match_brute_force_for_each_code_length(spark):
    rng = np.random.default_rng(2)
    codes = [rng.bytes(length) for length in (1, 8, 13) for _ in range(400)] + [
        b"\xff" * 8
    ] * 600
    expected = []
    for query_id in range(0, len(codes), 20):
        distances = sorted(
            (
                (int.from_bytes(code) ^ int.from_bytes(codes[query_id])).bit_count(),
                vec_id,
            )
            for vec_id, code in enumerate(codes)
            if vec_id != query_id and len(code) == len(codes[query_id])
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:7], 1)
        ]
    codes_df = make_df(spark, CODE_SCHEMA, enumerate(codes))
    assert (
        collect_sorted_rows(
            find_nearest_codes(
                codes_df, codes_df.where("vec_id % 20 = 0"), k=7, rows_per_shard=700
            )
        )
        == expected
    )


def test_search_radius_stops_growing_once_kth_distance_is_covered():
    codes = np.random.default_rng(3).integers(0, 256, (20_000, 8))
    codes[1:6] = codes[0] ^ np.eye(5, 8, dtype=int)
    candidates, distances = MultiIndex(codes).search(codes[0], 6)
    assert len(candidates) < 20 and sorted(distances)[:6] == [0, 1, 1, 1, 1, 1]


def test_handles_edge_case_codes(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\xff"),
        (3, None),
        (4, b""),
        (5, b""),
        (None, b"\x00"),
    ]
    codes_df = with_clashing_columns(make_df(spark, CODE_SCHEMA, rows))
    assert collect_sorted_rows(find_nearest_codes(codes_df, codes_df)) == [
        (1, 1, 2, 8),
        (2, 1, 1, 8),
    ]


def test_sign_code_has_one_bit_per_component(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [1, -1, 0, 2, 0, 0, 0, 1, 5]), (2, None), (3, [0.0])]
    )
    assert collect_sorted_rows(compute_sign_codes(vectors_df)) == [
        (1, bytes([0b10010001, 0b10000000]))
    ]


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert find_nearest_neighbours(empty_df, single_row_df).isEmpty()
    assert find_nearest_codes(
        compute_sign_codes(single_row_df), compute_sign_codes(empty_df)
    ).isEmpty()
