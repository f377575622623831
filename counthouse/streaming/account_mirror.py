"""Streaming CDC replica of the accounts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from counthouse.functions.buckets import id_bucket
from counthouse.plans.feed.decode import decode_table_changes
from counthouse.plans.feed.replay import LOG_ORDER
from counthouse.streaming.job import MicroBatch, StreamJob

MIRRORED_COLUMNS = (
    "lsn",
    "customer_id",
    "account_type",
    "balance",
    "currency",
    "created_at",
)


class AccountMirror(StreamJob):
    """Applies the inserts, updates and deletes of a message stream in log order.

    Spark's state store holds only the latest change per account, so state size is bounded by the
    number of accounts. Deletes remain in state as tombstones, so an older change cannot restore a
    deleted account. Each micro-batch writes only the affected accounts and never reads the table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accounts = self._keyed_table("accounts", "bucket", keys=["account_id"])

    def select(self, stream_df: DataFrame) -> DataFrame:
        latest_change = max_by(
            struct(*MIRRORED_COLUMNS, "is_delete"), struct(*LOG_ORDER)
        )
        return (
            decode_table_changes(stream_df, "accounts")
            .groupBy(col("id").alias("account_id"))
            .agg(latest_change.alias("change"))
            .select("account_id", "change.*", id_bucket("account_id").alias("bucket"))
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.accounts):
            self.accounts.upsert(
                batch.rows.where("NOT is_delete").drop("is_delete"),
                batch.rows.where("is_delete"),
                batch.notes,
            )

    def result(self) -> DataFrame:
        return self.accounts.read().drop("bucket")
