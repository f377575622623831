import random
from itertools import combinations

import numpy as np
import pytest

from counthouse.llm.jaccard_join import (
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    make_texts_df,
    with_clashing_columns,
    words,
)


def brute_force_clusters(texts: list[str], similarity: SimilarityConfig) -> list[tuple]:
    n = similarity.shingle_words
    shingle_sets = [
        {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))}
        for tokens in map(words, texts)
    ]
    degrees, cluster_ids = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= similarity.threshold
        ):
            degrees[a] += 1
            degrees[b] += 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, degrees[doc_id], cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate variants above and below the similarity threshold, a dense near-duplicate cluster,
    a chain of successive edits and documents that share a passage."""
    texts = []
    for base in (generate_text(rng, 150) for _ in range(12)):
        texts += [
            base,
            base,
            *(apply_random_edits(rng, base, num_edits) for num_edits in range(1, 8)),
        ]
    cluster_base, chain_text, shared_passage = (
        generate_text(rng, 200) for _ in range(3)
    )
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(120)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(20)]
    texts += [f"{shared_passage} {generate_text(rng, 60)}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "sets_per_block"),
    [(DEFAULT_SIMILARITY, 16), (SimilarityConfig(3, 0.9), 1000)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, set_conf, similarity, sets_per_block
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    texts = generate_near_duplicates(random.Random(sets_per_block))
    clusters_df = cluster_near_duplicates(
        make_texts_df(spark, enumerate(texts)),
        similarity,
        sets_per_block=sets_per_block,
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, similarity)


def test_each_pruning_stage_requires_minimum_matches_to_meet_posterior_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches: int, num_hashes: int) -> float:
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= DEFAULT_SIMILARITY.threshold].sum() / density.sum()

    for span, min_matches in DEFAULT_SIMILARITY.looks():
        assert (
            posterior(min_matches - 1, span.stop)
            < DEFAULT_SIMILARITY.tolerance
            <= posterior(min_matches, span.stop)
        )
    assert (
        1 - DEFAULT_SIMILARITY.threshold**4
    ) ** DEFAULT_SIMILARITY.bands <= DEFAULT_SIMILARITY.tolerance


@pytest.fixture(scope="module")
def odd_rows(spark):
    long_text = generate_text(random.Random(0), 200_000)
    same_prefix_text = long_text[: len(long_text) // 2] + generate_text(
        random.Random(1), 100_000
    )
    rows = [
        *[(1, None), (2, ""), (3, "")],
        *[
            (4, "too short"),
            (4, "too short"),
            (5, " too\nshort"),
            (None, "too short"),
            (6, "too short too"),
        ],
        *[(7, "a b c d e f g h"), (8, "a b c d e f g h i")],
        *[(9, long_text), (10, f"{long_text} more"), (11, same_prefix_text)],
    ]
    return with_clashing_columns(make_texts_df(spark, rows))


def test_clusters_edge_cases_and_pair_exactly_at_threshold(odd_rows):
    assert collect_sorted_rows(
        cluster_near_duplicates(odd_rows), "doc_id", "class_id", "links"
    ) == [
        *[
            (None, 4, 2),
            (1, 1, 0),
            (2, 2, 0),
            (3, 3, 0),
            (4, 4, 2),
            (5, 4, 2),
            (6, 6, 0),
        ],
        *[(7, 7, 1), (8, 7, 1), (9, 9, 1), (10, 9, 1), (11, 11, 0)],
    ]


def test_deduplication_keeps_one_row_per_cluster(odd_rows):
    deduplicated_df = drop_near_duplicates(odd_rows)
    assert deduplicated_df.columns == odd_rows.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "leader") == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 4, 6, 7, 9, 11)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_texts_df(spark, [])).isEmpty()
