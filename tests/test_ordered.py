import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from counthouse.operators.asof import join_as_of
from counthouse.operators.ordered import SLICE_COLUMN, OrderedGroups
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("small_groups_are_hot")


def make_skewed_rows() -> list[tuple]:
    """Build rows with a hot key, a hot null key, rare keys and long runs of null values."""
    rng = random.Random(3)
    keys = ["hot"] * 90 + [None] * 40 + ["a", "a", "b"]
    return [
        (key, position, None if position % 60 < 25 else rng.randrange(-50, 50))
        for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize("split", [OrderedGroups.of, OrderedGroups.of_few])
def test_sliced_window_functions_match_sequential_reference(spark, split):
    expected = []
    for _, group in groupby(make_skewed_rows(), key=lambda row: row[0]):
        group_rows = list(group)
        padded_values = [None, *(row[2] for row in group_rows), None]
        for row_number, row in enumerate(group_rows, start=1):
            frame_values = [
                value for value in padded_values[: row_number + 1] if value is not None
            ]
            running_aggs = (
                (sum(frame_values), max(frame_values)) if frame_values else (None, None)
            )
            expected.append(
                (
                    *row,
                    row_number,
                    *running_aggs,
                    padded_values[row_number - 1],
                    padded_values[row_number + 1],
                )
            )

    groups = split(
        make_df(spark, "key string, place int, value int", make_skewed_rows()),
        ["key"],
        ["place"],
    )
    result = (
        groups.with_row_number("number")
        .with_running_sums({"sum": "value"})
        .with_running_max("max", "value")
        .with_previous("previous", "value")
        .with_next("next", "value")
    )
    assert groups.rows.where("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 2
    assert_same_rows(collect_sorted_rows(result.to_frame()), expected)


def test_with_next_skips_slices_emptied_by_filter(spark):
    groups = OrderedGroups.of_few(spark.range(100), [], ["id"]).where(
        col("id").isin(0, 99)
    )
    assert collect_sorted_rows(groups.with_next("next", "id").to_frame()) == [
        (0, 99),
        (99, None),
    ]


def test_duplicate_rows_are_split_across_slices_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr(
        "'same' AS key", "1 AS value"
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], [desc("value")])
    assert (
        groups.rows.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] <= 100
    )
    assert collect_sorted_rows(groups.with_row_number("n").to_frame(), "n") == [
        (n,) for n in range(1, 401)
    ]


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(5)
    keys = [1, 1, 1, 2, 3, None]
    times = [*range(12), None]
    rows = [(rng.choice(keys), rng.choice(times)) for _ in range(150)]
    events = [
        (rng.choice(keys), rng.choice(times), rng.randrange(4)) for _ in range(25)
    ]

    def find_latest_event(key, row_time):
        matches = [
            (event_time, value)
            for event_key, event_time, value in events
            if None not in (key, row_time, event_time)
            and event_key == key
            and event_time <= row_time
        ]
        return max(matches, default=(None, None))

    joined_df = join_as_of(
        make_df(spark, "key int, time int", rows),
        make_df(spark, "key int, since int, value int", events),
        keys=["key"],
        row_time="time",
        event_time="since",
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*row, *find_latest_event(*row)) for row in rows],
    )
