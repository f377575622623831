from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id

from counthouse.functions.dates import month_end, month_ends
from counthouse.operators.checks import (
    AcceptedValues,
    NotNull,
    find_rule_violations,
    run_column_tests,
    find_orphans,
)
from counthouse.operators.fallback import fill_nulls_from
from counthouse.operators.latest import greatest_per_key
from counthouse.operators.pairs import salted_join, expand_member_pairs
from counthouse.operators.rollup import roll_up
from tests.builders import at, make_df, collect_sorted_rows


def test_greatest_per_key_ranks_nulls_highest_and_keeps_null_keys(spark):
    rows = [(1, 9, 9), (1, None, 1), (1, None, 2), (None, 1, 1), (None, 2, 0)]
    df = make_df(spark, "key int, a int, b int", rows)
    assert collect_sorted_rows(greatest_per_key(df, ["key"], ["a", "b"])) == [
        (None, 2, 0),
        (1, None, 2),
    ]


def test_roll_up_distinguishes_null_keys_from_totals(spark):
    df = make_df(
        spark,
        "region int, branch int, loans int",
        [(1, 1, 10), (1, None, 5), (None, 2, 1)],
    )
    levels = [["region"], ["branch"]]
    totals_df = roll_up(
        df, [], levels, [F.sum("loans").alias("n")], "level", grand_total=True
    )
    assert collect_sorted_rows(totals_df, "level", "region", "branch", "n") == [
        (0, None, None, 16),
        (1, None, None, 1),
        (1, 1, None, 15),
        (2, None, 2, 1),
        (2, 1, None, 5),
        (2, 1, 1, 10),
    ]


def test_fallback_fills_nulls_per_column_only_where_condition_holds(spark):
    schema = "key int, weight int, month int"
    df = make_df(
        spark, schema, [(1, None, 5), (1, 7, None), (2, None, None), (None, None, None)]
    )
    fallback_df = make_df(spark, schema, [(1, 1, 3), (1, 2, 3), (None, 9, 9)])
    assert collect_sorted_rows(
        fill_nulls_from(df, fallback_df, ["key"], when=isnull("weight"))
    ) == [
        (None, None, None),
        (1, 1, 5),
        (1, 2, 5),
        (1, 7, None),
        (2, None, None),
    ]


def test_sharded_groups_produce_each_pair_once(spark):
    group_by_member = {
        member: "big" if member % 5 else "small" for member in range(30)
    } | {30: "alone"}
    group_pairs = [("big", "big"), ("big", "small"), ("small", "big")]
    pairs_df = expand_member_pairs(
        make_df(spark, "id int, group string", group_by_member.items()),
        make_df(spark, "group string, other_group string", group_pairs),
        members_per_shard=4,
    )
    expected = [
        (a, b)
        for a, b in combinations(group_by_member, 2)
        if (group_by_member[a], group_by_member[b]) in group_pairs
    ]
    assert collect_sorted_rows(pairs_df, "id", "other_id") == expected


@pytest.mark.parametrize("rows_per_shard", [2, 100])
@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_salted_join_matches_rare_and_hot_keys_but_not_nulls(
    spark, set_conf, rows_per_shard, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    join_keys = (
        [("many", 1)] * 9
        + [("many", 2), ("two", 1), ("two", 1)]
        + [(None, 1), ("many", None)] * 3
    )
    left_rows = [(n, *key) for n, key in enumerate([*join_keys, ("left only", 1)])]
    right_rows = [
        (n, *key) for n, key in enumerate([*join_keys, ("right only", 1)])
    ] * 2
    joined_df = salted_join(
        make_df(spark, "id int, kind string, part int", left_rows),
        make_df(spark, "other_id int, kind string, part int", right_rows),
        ["kind", "part"],
        "id",
        rows_per_shard,
    )
    expected = [
        (a[0], b[0])
        for a in left_rows
        for b in right_rows
        if a[1:] == b[1:] and None not in a
    ]
    assert collect_sorted_rows(joined_df, "id", "other_id") == sorted(expected)


def test_large_group_pairs_are_distributed_across_partitions(spark):
    members_df = spark.range(4000, numPartitions=1).selectExpr(
        "id", "'one mailbox' AS `group`"
    )
    pairs_df = expand_member_pairs(
        members_df,
        make_df(spark, "group string, other_group string", [("one mailbox",) * 2]),
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 4000 * 3999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_nulls_fail_only_the_not_null_check(spark):
    df = make_df(
        spark, "kind string, parent int", [("A", 1), ("a", 2), ("a", -1), (None, None)]
    )
    assert collect_sorted_rows(
        run_column_tests(df, [NotNull("kind"), AcceptedValues("kind", ["A"])])
    ) == [
        ("kind", "accepted_values", "a", 2),
        ("kind", "not_null", None, 1),
    ]
    assert collect_sorted_rows(
        find_rule_violations(df, {"positive": col("parent") > 0}, "rule")
    ) == [("a", -1, "positive")]
    parents_df = make_df(spark, "id int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(
        find_orphans(df, "parent", parents_df, "id"), "parent"
    ) == [(-1,), (2,)]


def test_month_ends_handle_year_boundaries_and_leap_days():
    assert month_end(date(2024, 4, 30), -2) == date(2024, 2, 29)
    assert month_ends(date(2024, 12, 31), date(2025, 2, 27)) == [
        date(2024, 12, 31),
        date(2025, 1, 31),
    ]
