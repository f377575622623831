import pytest
from pyspark.sql import DataFrame

from counthouse.operators.skew import (
    broadcast_if_small,
    build_hot_key_filter,
    join_lookup,
)
from tests.builders import collect_sorted_rows


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark, set_conf) -> DataFrame:
    """Build a DataFrame where a third of the rows have key 0, and scale Spark's size thresholds down to match."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 40)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS v")


def test_hot_key_filter_matches_only_skewed_key(skewed):
    assert collect_sorted_rows(
        skewed.where(build_hot_key_filter(skewed, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert build_hot_key_filter(skewed, ["v"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_to_aggregated_lookup_uses_aqe_skew_join(skewed, capsys, how):
    key_counts_df = skewed.groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        join_lookup(skewed, key_counts_df, "key", how), capsys
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, capsys):
    lookup_df = spark.range(10).toDF("key")
    assert "Broadcast" in get_executed_plan(
        skewed.join(broadcast_if_small(lookup_df, 10), "key"), capsys
    )
    assert "Broadcast" not in get_executed_plan(
        skewed.join(broadcast_if_small(lookup_df, 9), "key"), capsys
    )
