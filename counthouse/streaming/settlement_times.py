"""Track the settlement latency and outcome of pending transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)

from counthouse.functions.buckets import id_bucket
from counthouse.functions.transactions import PENDING
from counthouse.operators.latest import first_per_key
from counthouse.operators.skew import join_lookup
from counthouse.plans.feed.decode import decode_table_changes
from counthouse.plans.feed.replay import LOG_ORDER
from counthouse.streaming.job import MicroBatch, StreamJob
from counthouse.workspace import materialize

DELETED = "DELETED"


class SettlementTimes(StreamJob):
    """Matches each pending transaction to the first subsequent change that settles or deletes it.

    Changes can arrive out of order, so the full status history is retained. Each micro-batch
    recomputes only the transactions it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.statuses = self._table("statuses", "bucket", sort_by=["id"])
        self.settlements = self._keyed_table(
            "settlements", "bucket", keys=["transaction_id"]
        )

    def select(self, stream: DataFrame) -> DataFrame:
        status = when(col("is_delete"), DELETED).otherwise(col("status"))
        return (
            decode_table_changes(stream, "transactions")
            .select("id", *LOG_ORDER, "committed_at", status.alias("status"))
            .where(isnotnull("status"))
            .withColumn("bucket", id_bucket("id"))
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.statuses):
            self.statuses.append(batch.rows, batch.notes)
        if batch.is_new_to(self.settlements):
            history_df = self.statuses.read(self.statuses.partitions_of(batch.rows))
            settlements_df = _compute_settlements(
                materialize(batch.related(history_df, "id"))
            )
            self.settlements.upsert(settlements_df, notes=batch.notes)

    def result(self) -> DataFrame:
        return self.settlements.read().drop("bucket")


def _compute_settlements(statuses_df: DataFrame) -> DataFrame:
    is_pending = col("status") == PENDING
    pending_df = first_per_key(
        statuses_df.where(is_pending), ["id"], LOG_ORDER
    ).selectExpr("id", "bucket", "lsn AS pending_lsn", "committed_at AS pending_at")
    later_changes_df = join_lookup(
        statuses_df.where(~is_pending), pending_df, "id"
    ).where("lsn > pending_lsn")
    first_change = min_by(struct("status", "committed_at"), struct(*LOG_ORDER))
    resolutions_df = (
        later_changes_df.groupBy("id")
        .agg(first_change.alias("first"))
        .select("id", "first.*")
    )
    return pending_df.join(resolutions_df, "id", "left").select(
        col("id").alias("transaction_id"),
        "pending_at",
        coalesce("status", lit(PENDING)).alias("outcome"),
        col("committed_at").alias("resolved_at"),
        (unix_millis("committed_at") - unix_millis("pending_at")).alias("wait_ms"),
        "bucket",
    )
