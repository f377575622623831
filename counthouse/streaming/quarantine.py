"""Quarantine messages rejected during landing so they can be inspected and repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from counthouse.plans.feed.monitoring import find_rejected_messages
from counthouse.streaming.job import MicroBatch, StreamJob


class Quarantine(StreamJob):
    """Stores each message with no CDC row image once, with its raw value and rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = self._table("messages", "month")

    def select(self, stream: DataFrame) -> DataFrame:
        return find_rejected_messages(stream).withColumn(
            "month", trunc("msg_ts", "month")
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.messages):
            self.messages.append(batch.rows, batch.notes)

    def result(self) -> DataFrame:
        return self.messages.read().drop("month")
