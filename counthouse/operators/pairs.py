"""Many-to-many joins whose output is much larger than their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, isnotnull, pmod, struct, xxhash64

from counthouse.operators.skew import join_lookup, get_shuffle_partitions

ROWS_PER_SHARD = 200


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner join with salting, so keys that are frequent on both sides are spread across tasks.

    Spark sizes tasks by their input, so it would process such a key in a single task. Instead, its
    left rows are hashed into shards by `left_id` and its right rows are replicated to every shard.
    The fixed partition count and the join hint stop Spark from coalescing the shards.

    The shard count lookup only includes keys that need multiple shards. Spark may broadcast it,
    and including every key would make each task's memory use grow with the total input size.
    """
    keys = list(keys)
    shard_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        # Null keys must not match, but would compare equal inside the struct join key below.
        for key in keys:
            df = df.where(isnotnull(key))
        return join_lookup(df, shard_counts.where("_shards > 1"), keys, "left").fillna(
            {"_shards": 1}
        )

    salted = with_shard_count(left).withColumn(
        "_shard", pmod(xxhash64(left_id), "_shards")
    )
    replicated = with_shard_count(right).selectExpr(
        "*", "explode(sequence(0, _shards - 1)) AS _shard"
    )
    # Use one identically typed join key: if Spark dropped or cast part of it, it would reshuffle both sides.
    join_key = struct(*keys, "_shard").cast(
        salted.select(*keys, "_shard").schema.toNullable()
    )
    salted, replicated = (
        df.withColumn("_shard", join_key).repartition(
            get_shuffle_partitions(left), "_shard"
        )
        for df in (salted, replicated)
    )
    return (
        replicated.drop(*keys)
        .join(salted.hint("merge"), "_shard")
        .drop("_shard", "_shards")
    )


def expand_member_pairs(
    members: DataFrame, matches: DataFrame, members_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Expand group matches into member pairs with `id` < `other_id`, keeping the smaller id's `group`.

    `members` has `id` and `group`; `matches` has `group` and `other_group`, in both directions.
    No similarity comparison happens here: the join only expands the given matches.
    """
    other_members = members.selectExpr("id AS other_id", "`group` AS other_group")
    # Spark estimates the members' size from compressed files. A sort-merge join can spill, unlike a broadcast.
    matched_members = matches.join(other_members.hint("merge"), "other_group")
    pairs = salted_join(members, matched_members, ["group"], "id", members_per_shard)
    return pairs.where("id < other_id").select("id", "other_id", "group")
