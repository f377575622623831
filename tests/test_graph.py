import random
from itertools import pairwise

import numpy as np
import pytest

from counthouse.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    find_roots,
    page_rank,
)
from tests.builders import make_df, collect_sorted_rows


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path_nodes = random.Random(1).sample(range(1000, 1400), 400)
    star_edges = [(5, leaf) for leaf in range(-3, 60)]
    edges_df = make_df(
        spark,
        "source bigint, target bigint",
        [*pairwise(path_nodes), *star_edges, *star_edges, (70, 70)],
    )
    expected = (
        {node: 1000 for node in path_nodes}
        | {leaf: -3 for _, leaf in star_edges}
        | {70: 70}
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        expected.items()
    )


def test_find_roots_handles_long_chain_and_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 150)]
    cyclic_edges = [
        (200, 200),
        (201, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 302),
    ]
    roots_df = find_roots(
        make_df(spark, "node int, parent int", chain_edges + cyclic_edges)
    )
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_page_rank_with_sharded_edges_matches_power_iteration(spark):
    weights = np.random.default_rng(2).integers(0, 4, (9, 9)).astype(float)
    weights[[3, 7]] = 0
    edges = [
        (int(source), int(target), weights[source, target])
        for source, target in np.argwhere(weights)
    ]
    weights[[3, 7]] = 1
    expected = np.full(9, 1 / 9)
    for _ in range(5):
        expected = 0.15 / 9 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = make_df(spark, "source int, target int, weight double", edges)
    scores = dict(
        collect_sorted_rows(page_rank(edges_df, iterations=5, links_per_shard=2))
    )
    assert list(scores.values()) == pytest.approx(expected)


def test_earliest_arrivals_respect_time_order_and_hop_limit(spark):
    slow_direct_path = [("start", "c", 50)]
    fast_multi_hop_path = [("start", "a", 11), ("a", "b", 12), ("b", "c", 13)]
    unusable_edges = [
        ("start", "same time", 10),
        ("c", "a step too far", 20),
        ("a", "undated", None),
    ]
    edges = [
        *slow_direct_path,
        *fast_multi_hop_path,
        *unusable_edges,
        ("c", "d", 60),
        ("a", "late start", 30),
    ]
    arrivals_df = find_earliest_arrivals(
        make_df(spark, "node string, at int", [("start", 10), ("late start", 99)]),
        make_df(spark, "source string, target string, at int", edges),
        most_steps=3,
    )
    assert collect_sorted_rows(arrivals_df) == [
        ("a", 11, 1),
        ("b", 12, 2),
        ("c", 13, 1),
        ("d", 60, 2),
        ("late start", 30, 0),
        ("start", 10, 0),
    ]
