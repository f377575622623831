"""Tests for near-duplicate removal when a cluster is much larger than a block."""

import random

from counthouse.llm import jaccard_join
from counthouse.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.builders import collect_sorted_rows
from tests.llm.corpora import apply_random_edits, generate_text, make_texts_df


def test_retains_same_documents_as_all_pairs_comparison(spark):
    rng = random.Random(0)
    original = generate_text(rng, 300)
    cluster = [apply_random_edits(rng, original, 1) for _ in range(60)]
    # These share buckets with the cluster, but each matches only its own near duplicate or a single cluster member.
    non_members = [apply_random_edits(rng, original, 10) for _ in range(30)]
    non_member_duplicates = [apply_random_edits(rng, text, 1) for text in non_members]
    borderline_matches = [f"{text} {generate_text(rng, 73)}" for text in cluster[:30]]
    documents_df = make_texts_df(
        spark,
        enumerate(cluster + non_members + non_member_duplicates + borderline_matches),
    )

    representatives = collect_sorted_rows(
        cluster_near_duplicates(documents_df).where("doc_id = class_id"), "doc_id"
    )
    assert 20 < len(representatives) <= 31
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents_df, sets_per_block=6), "doc_id"
        )
        == representatives
    )


def test_tile_row_count_is_linear_in_cluster_size_and_bands(spark, monkeypatch):
    rng = random.Random(1)
    tile_row_counts = []
    find_links = jaccard_join._links

    def find_links_spy(tiled_df, *args):
        tile_row_counts.append(tiled_df.count())
        return find_links(tiled_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", find_links_spy)
    original = generate_text(rng, 200)
    cluster_df = make_texts_df(
        spark, [(n, apply_random_edits(rng, original, 1)) for n in range(1000)]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(cluster_df, sets_per_block=50), "doc_id"
    ) == [(0,)]
    assert sum(tile_row_counts) <= 3 * 1000 * jaccard_join.DEFAULT_SIMILARITY.bands
