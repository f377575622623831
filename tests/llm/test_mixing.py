import random
from collections import Counter, defaultdict

import pytest

from counthouse.llm.mixing import (
    MixPlan,
    find_golden_ratio_stride,
    mix_sources,
    assign_cyclic_weights,
    compute_document_sizes,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "doc_id bigint, source string, words bigint"
BLOCK_SIZE = 16


def plan_mix(spark, rows: list[tuple], weights: list[tuple], **options) -> MixPlan:
    sizes_df = compute_document_sizes(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), "words"
    )
    return mix_sources(
        sizes_df, make_df(spark, "source string, weight double", weights), **options
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["big", "middle", "small", None], [20, 5, 1, 3], k=400)
    return [
        (doc_id, source, rng.randrange(100)) for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def weights() -> list[tuple]:
    return [("big", 1.0), ("middle", 2.0), ("small", 3.0), (None, 1.0)]


@pytest.fixture(scope="module")
def pieces(spark, corpus, weights) -> list[tuple]:
    return collect_sorted_rows(
        plan_mix(spark, corpus, weights, block_size=BLOCK_SIZE).pieces
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Of 1,000 words, source a is capped at 30. Redistribution lifts b from 250 past 300, so it is capped too.
    rows = [(1, "a", 10), (2, "b", 100), (3, "c", 400), (4, "d", 490)]
    plan = plan_mix(spark, rows, [(source, 1.0) for source in "abcd"])
    assert collect_sorted_rows(plan.taken(), "id", "target", "taken") == [
        (1, 30, 30),
        (2, 300, 300),
        (3, 335, 335),
        (4, 335, 335),
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes_df = compute_document_sizes(
        make_df(
            spark, SCHEMA, [(1, name, 1) for name in ("é", None, "a10", "Z", "a2")]
        ),
        "words",
    )
    assert collect_sorted_rows(assign_cyclic_weights(sizes_df, (1, 2, 3))) == [
        (None, 2),
        ("Z", 1),
        ("a10", 2),
        ("a2", 3),
        ("é", 1),
    ]


def test_slots_are_full_blocks_except_last_per_source(pieces):
    slot_sizes, source_by_slot = Counter(), {}
    for slot, offset, source, _, _, _, length in pieces:
        assert (
            offset == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        slot_sizes[slot] += length
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    last_slots = {source: slot for slot, source in source_by_slot.items()}
    assert {slot for slot, size in slot_sizes.items() if size != BLOCK_SIZE} <= set(
        last_slots.values()
    )


def test_every_prefix_is_within_three_blocks_of_source_proportions(pieces):
    slot_sources = list({slot: source for slot, _, source, *_ in pieces}.values())
    totals = Counter(slot_sources)
    running_counts = Counter()
    for count, source in enumerate(slot_sources, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - total * count / len(slot_sources)) < 3
            for name, total in totals.items()
        )


def test_source_is_read_in_shuffled_epochs_without_gaps(corpus, pieces):
    sizes = {
        doc_id: size for doc_id, source, size in corpus if source == "small" and size
    }
    sizes_by_epoch = defaultdict(Counter)
    for _, _, source, doc_id, epoch, start, length in pieces:
        if source == "small":
            assert start == sizes_by_epoch[epoch][doc_id] and epoch == max(
                sizes_by_epoch
            )
            sizes_by_epoch[epoch][doc_id] += length
    assert list(sizes_by_epoch.values()) == [sizes] * 3
    assert len({tuple(order) for order in (sizes, *sizes_by_epoch.values())}) == 4


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, small_groups_are_hot, corpus, weights, pieces
):
    assert (
        collect_sorted_rows(
            plan_mix(spark, corpus[::-1], weights, block_size=BLOCK_SIZE).pieces
        )
        == pieces
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, 5),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "empty", -1),
        (4, "unlisted", 10**6),
    ]
    plan = plan_mix(
        spark,
        rows,
        [(None, 1.0), ("a", 1.0), ("a", None), ("empty", 1.0), ("absent", 1.0)],
    )
    assert collect_sorted_rows(
        plan.taken(), "id", "size", "source_size", "target", "taken"
    ) == [
        (None, 5, 5, 15, 15),
        (1, 10, 10, 30, 30),
        (2, 0, 10, 30, 0),
        (3, 0, 0, 0, 0),
        (4, 10**6, 10**6, 0, 0),
    ]
    mixed_df = plan.apply_to(with_clashing_columns(make_df(spark, SCHEMA, rows)))
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "copies")
        == [(None, "mine")] * 3 + [(1, "mine")] * 6
    )


def test_handles_empty_input(spark):
    assert plan_mix(spark, [], []).taken().isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 89, 30_030])
def test_stride_visits_every_slot(slots):
    stride = find_golden_ratio_stride(slots)
    assert {slot * stride % slots for slot in range(slots)} == set(range(slots))
