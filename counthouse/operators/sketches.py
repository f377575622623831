"""Two-stage aggregation of mergeable sketches over any number of input tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

NUM_SALT_BUCKETS = 512


def aggregate_partial_sketches(
    df: DataFrame, keys: Sequence[str], *partial_aggs: Column
) -> GroupedData:
    """Pre-aggregate by key and salt bucket, then group by key for the final merge.

    A sketch is far larger than a sum. Without salting, a key present in every input partition
    would send one sketch per task, potentially a million, to a single reducer.
    """
    salt = spark_partition_id() % NUM_SALT_BUCKETS
    return (
        df.withColumn("_lane", salt)
        .groupBy(*keys, "_lane")
        .agg(*partial_aggs)
        .groupBy(*keys)
    )
