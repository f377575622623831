"""Helpers for handling data skew in joins and grouped operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnull, xxhash64

HOT_KEY_ROWS_CONF = "spark.counthouse.hotGroupRows"
HOT_KEY_ROWS = 20_000
SAMPLED_HOT_KEY_ROWS = 200
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_PUSHDOWN_KEYS = 1000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if there are no hot keys.

    The number of hot keys is capped at the shuffle partition count. Every other group is then
    small or no larger than an average partition, so it fits in a single task. Sizes are estimated
    from a sample, which only affects a group's execution strategy, never the result.
    """
    min_rows = int(rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))
    min_sampled_rows = min(min_rows, SAMPLED_HOT_KEY_ROWS)
    key_hash = xxhash64(*keys)
    sample = rows.select(*keys).sample(min_sampled_rows / min_rows, seed=0)
    key_counts = (
        sample.groupBy(key_hash.alias("group"))
        .count()
        .where(col("count") >= min_sampled_rows)
    )
    hot_keys = (
        key_counts.orderBy(desc("count")).limit(get_shuffle_partitions(rows)).collect()
    )
    return key_hash.isin([row.group for row in hot_keys]) if hot_keys else None


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup that was aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. The join would otherwise reuse the aggregation's partitioning and process the hot key in
    one task, so the lookup is rebalanced. Spark then broadcasts it if its runtime size is small, and
    splits the skewed partitions otherwise.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` occurs in `keys_df`, using null-safe equality.

    Small key sets are pushed down to the scan as a filter that skips pages. Larger sets are
    broadcast, and `df` is shuffled only when they exceed the broadcast limit.
    """
    keys = keys_df.select(col(key).alias("_wanted"))
    if (key_count := keys.count()) <= MAX_PUSHDOWN_KEYS:
        key_values = {value for (value,) in keys.collect()}
        return df.where(
            col(key).isin(key_values) | (isnull(key) & (None in key_values))
        )
    lookup = (
        broadcast(keys)
        if key_count <= MAX_BROADCAST_KEYS
        else keys.distinct().hint("rebalance")
    )
    return df.join(lookup, col(key).eqNullSafe(col("_wanted")), "semi")


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup if it has at most `max_rows` rows; otherwise leave it to a shuffle join.

    Intended for lookups that are themselves join results, whose size the planner overestimates.
    """
    return (
        broadcast(lookup) if lookup.limit(max_rows + 1).count() <= max_rows else lookup
    )
