"""Kafka reader for the change feed. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, shiftleft

# Layout of the 63-bit message id.
TOPIC_BITS = 5
PARTITION_BITS = 13
OFFSET_BITS = 45


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    messages_per_batch: int = 5_000_000,
) -> DataFrame:
    """Stream topics from their earliest offsets, or resume from the checkpoint if there is one."""
    reader = spark.readStream.format("kafka").options(
        **{"kafka.bootstrap.servers": bootstrap_servers},
        subscribe=",".join(topics),
        startingOffsets="earliest",
        maxOffsetsPerTrigger=messages_per_batch,
        # Split the offset range of a hot Kafka partition across several tasks.
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    return to_feed_messages(reader.load(), topics)


def to_feed_messages(records_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to the change feed schema, packing topic, partition and offset into `msg_id`.

    Each topic is encoded as its index in `topics`, so new topics must be added at the end.
    """
    if len(topics) > 1 << TOPIC_BITS:
        raise ValueError(f"Message ids have room for {1 << TOPIC_BITS} topics")
    topic_index = array_position(lit(list(topics)), col("topic")) - 1
    topic_partition_id = shiftleft(topic_index, PARTITION_BITS) + col("partition")
    return records_df.select(
        (shiftleft(topic_partition_id, OFFSET_BITS) + col("offset")).alias("msg_id"),
        "topic",
        col("timestamp").alias("msg_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
