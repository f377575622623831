"""Streaming counts and amounts of new transactions by hour and type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, isnotnull, lit, to_date

from counthouse.functions.money import sum_money
from counthouse.plans.feed.decode import INSERT, decode_table_changes
from counthouse.streaming.job import MicroBatch, StreamJob


class HourlyTotals(StreamJob):
    """Counts each inserted transaction exactly once, even with duplicate or late delivery.

    Duplicates share the original's `created_at`, so deduplication reads only that day's partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self._table("totals")
        self.counted = self._table("counted", "day")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return (
            decode_table_changes(stream_df, "transactions")
            .where((col("op") == INSERT) & isnotnull("created_at"))
            .select(
                "id",
                "created_at",
                "txn_type",
                "amount",
                to_date("created_at").alias("day"),
            )
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def apply(self, batch: MicroBatch) -> None:
        # `counted` is committed last, so a retry identifies the same transactions as new.
        if not batch.is_new_to(self.counted):
            return
        counted_df = self.counted.read_like(
            batch.rows, self.counted.partitions_of(batch.rows)
        )
        new_df = batch.rows.subtract(batch.related(counted_df, "id"))
        if batch.is_new_to(self.totals):
            self.totals.overwrite(self._totals_with(new_df), batch.notes)
        self.counted.append(new_df, batch.notes)

    def _totals_with(self, transactions_df: DataFrame) -> DataFrame:
        increments_df = transactions_df.select(
            date_trunc("hour", "created_at").alias("hour_start"),
            "txn_type",
            lit(1).alias("transaction_count"),
            col("amount").alias("total_amount"),
            col("amount").alias("largest_amount"),
        )
        return (
            increments_df.unionByName(self.totals.read_like(increments_df))
            .groupBy("hour_start", "txn_type")
            .agg(
                F.sum("transaction_count").alias("transaction_count"),
                sum_money("total_amount").alias("total_amount"),
                F.max("largest_amount").alias("largest_amount"),
            )
        )

    def result(self) -> DataFrame:
        return self.totals.read()
