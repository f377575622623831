"""Approximate quantiles and frequent items in one pass, without sorting or counting every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from counthouse.functions.dates import week_start
from counthouse.functions.money import MONEY
from counthouse.operators.sketches import aggregate_partial_sketches

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# KLL sketch size that keeps the rank error below 0.02% of the row count.
QUANTILE_SKETCH_SIZE = 16_384

# A frequent-items sketch overcounts by at most about 3 / counters of the row count. With this many
# counters per potential hot key, the error is a tenth of the frequency threshold.
COUNTERS_PER_HOT_KEY = 30


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the minimum, maximum and approximate quantiles of amounts per week and transaction type.

    The sketch stores integer cents, so each estimate is an amount that occurs in the data.
    """
    cents = (col("amount") * 100).cast("bigint")
    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    weekly_stats = aggregate_partial_sketches(
        transactions.withColumn("week_start", week_start("created_at")),
        ["week_start", "txn_type"],
        count("*").alias("count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    ).agg(
        F.sum("count").alias("transaction_count"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        kll_sketch_get_quantile_bigint(
            merged_sketch, lit(list(QUANTILES.values()))
        ).alias("cents"),
    )
    quantile_columns = [
        (get("cents", index).cast("decimal(20,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return weekly_stats.select(
        "week_start",
        "txn_type",
        "transaction_count",
        "min_amount",
        *quantile_columns,
        "max_amount",
    )


def find_hot_keys(
    messages: DataFrame, one_in_n: int = 1000, min_messages: int = 10
) -> DataFrame:
    """Return the keys that account for at least 1 / `one_in_n` of their topic's messages.

    Counts are never underestimated, so there are no false negatives; keys just below the threshold may appear.
    """
    num_counters = COUNTERS_PER_HOT_KEY * one_in_n
    topic_sketches = aggregate_partial_sketches(
        messages.where(isnotnull("msg_key")),
        ["topic"],
        expr(f"approx_top_k_accumulate(msg_key, {num_counters})").alias("sketch"),
        count("*").alias("count"),
    )
    top_keys = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in_n})"
    )
    estimated_count = col("estimated_messages")
    return (
        topic_sketches.agg(
            top_keys.alias("frequent"), F.sum("count").alias("topic_messages")
        )
        .select(
            "topic",
            inline("frequent").alias("msg_key", "estimated_messages"),
            "topic_messages",
        )
        .where(
            (estimated_count >= min_messages)
            & (estimated_count * one_in_n >= col("topic_messages"))
        )
    )
