import random
from collections import Counter
from itertools import accumulate, groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from counthouse.llm.packing import (
    PackingConstraints,
    Piece,
    pack_best_fit,
    pack_sequences,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "doc_id bigint, source string, family bigint, words bigint"
CONFLICT_MASKS = {1: 2, 2: 1, 4: 0, 8: 0}
RUN_STRATEGY = st.tuples(
    st.integers(1, 10),
    st.sampled_from(list(CONFLICT_MASKS)),
    st.sampled_from([0, 1, 2]),
    st.integers(1, 4),
)


def brute_force_packing(
    pieces: list[Piece], constraints: PackingConstraints
) -> list[tuple[int, int]]:
    """Return the best-fit (bin index, offset) for each piece by trying every bin."""
    bins, placements = [], []
    for piece in pieces:
        candidates = [
            (-sum(other.length for other in bin_pieces), bin_index)
            for bin_index, bin_pieces in enumerate([*bins, []])
            if sum(other.length for other in bin_pieces) + piece.length
            <= constraints.capacity
            and len({other.source for other in (*bin_pieces, piece)})
            <= constraints.most_sources
            and not any(
                0 < piece.cluster == other.cluster or piece.rivals == other.source
                for other in bin_pieces
            )
        ]
        negated_offset, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append(piece)
        placements.append((bin_index, -negated_offset))
    return placements


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(RUN_STRATEGY, max_size=25))
def test_assigns_each_piece_to_tightest_compatible_bin(runs):
    pieces = [
        Piece(length, source, CONFLICT_MASKS[source], cluster)
        for length, source, cluster, n in runs
        for _ in range(n)
    ]
    constraints = PackingConstraints(capacity=10, most_sources=2)
    assert list(pack_best_fit(pieces, constraints)) == brute_force_packing(
        pieces, constraints
    )


def test_sequences_satisfy_constraints_cover_all_words_and_are_nearly_full(spark):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(3.3, 1)) + 1 for _ in range(3000)]
    rows = [
        (n, rng.choice("aaabcdef"), n % 300 if n % 3 else 0, size)
        for n, size in enumerate(sizes)
    ]
    constraints = PackingConstraints(
        capacity=128, most_sources=3, rival_sources=[("a", "b")]
    )
    packed, packed_from_reversed = (
        collect_sorted_rows(
            pack_sequences(
                make_df(spark, SCHEMA, input_rows),
                "words",
                "family",
                constraints,
                pieces_per_batch=1000,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert packed == packed_from_reversed

    sequences = [
        list(zip(*pieces, strict=True))
        for _, pieces in groupby(packed, key=lambda row: row[0])
    ]
    for _, offsets, _, sources, clusters, _, _, lengths in sequences:
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 128
        assert len(set(clusters)) == len(clusters)
        assert len(set(sources)) <= 3 and not {"a", "b"} <= set(sources)
    spans = [
        (n, start, min(size - start, 128))
        for n, size in enumerate(sizes)
        for start in range(0, size, 128)
    ]
    assert (
        sorted((doc_id, start, length) for _, _, doc_id, *_, start, length in packed)
        == spans
    )
    assert sum(sizes) / (128 * len(sequences)) > 0.85


def test_heavily_duplicated_row_is_distributed_across_batches(
    spark, small_groups_are_hot
):
    packed_df = pack_sequences(
        make_df(spark, SCHEMA, [(1, "a", 7, 5)] * 900),
        "words",
        "family",
        pieces_per_batch=200,
    )
    sequences, copies = zip(
        *collect_sorted_rows(packed_df, "sequence", "copy"), strict=True
    )
    assert len(set(sequences)) == 900 and sorted(copies) == list(range(1, 901))
    assert max(Counter(sequence >> 32 for sequence in sequences).values()) < 250


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, 4),
        (1, None, None, 3),
        (2, "a", 1, None),
        (3, "a", 1, 0),
        (4, "a", 2, 23),
    ]
    packed_df = pack_sequences(
        with_clashing_columns(make_df(spark, SCHEMA, rows)),
        "words",
        "family",
        PackingConstraints(10),
    )
    assert collect_sorted_rows(
        packed_df, "sequence", "offset", "doc_id", "start", "length"
    ) == [
        (None, None, 2, 0, 0),
        (None, None, 3, 0, 0),
        (0, 0, 4, 0, 10),
        (1, 0, 4, 10, 10),
        (2, 0, 4, 20, 3),
        (2, 3, None, 0, 4),
        (2, 7, 1, 0, 3),
    ]


def test_handles_empty_input(spark):
    assert pack_sequences(make_df(spark, SCHEMA, []), "words", "family").isEmpty()
