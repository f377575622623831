"""Detect pass-through transfers, where the same amount enters and soon leaves an account."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_trunc,
    explode,
    isnotnull,
    to_date,
    trunc,
)

from counthouse.functions.dates import explode_days_within
from counthouse.functions.transactions import get_completed_transfers
from counthouse.operators.pairs import salted_join
from counthouse.streaming.job import MicroBatch, StreamJob

PASS_THROUGH_WINDOW = timedelta(hours=1)


class PassThroughTransfers(StreamJob):
    """Matches each completed transfer to onward transfers of the same amount within an hour.

    Each pair is written exactly once, by the micro-batch containing whichever of its two
    transfers arrives last.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = self._table("pairs", "month")
        self.transfers = self._table("transfers", "day")

    def select(self, stream: DataFrame) -> DataFrame:
        transfers_df = get_completed_transfers(stream).where(isnotnull("created_at"))
        return transfers_df.withColumn("day", to_date("created_at"))

    def apply(self, batch: MicroBatch) -> None:
        new_df = batch.rows
        # `transfers` is published last so that a retry does not read this batch as existing data.
        if batch.is_new_to(self.pairs):
            days_df = new_df.select(
                explode_days_within("created_at", PASS_THROUGH_WINDOW).alias("day")
            )
            existing_df = self.transfers.read_like(
                new_df, self.transfers.partitions_of(days_df)
            )
            pairs_df = _match_pass_through_transfers(
                new_df, new_df.unionByName(existing_df)
            ).unionByName(_match_pass_through_transfers(existing_df, new_df))
            self.pairs.append(
                pairs_df.withColumn("month", trunc("out_at", "month")), batch.notes
            )
        if batch.is_new_to(self.transfers):
            self.transfers.append(new_df, batch.notes)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("month")


def _match_pass_through_transfers(
    incoming_df: DataFrame, outgoing_df: DataFrame
) -> DataFrame:
    """Join incoming to outgoing transfers. A match falls in the same or the next hourly bucket,
    so adding the hour to the join key limits the candidate pairs for high-volume accounts.
    """
    hour = date_trunc("hour", "created_at")
    inflows_df = incoming_df.select(
        col("id").alias("in_id"),
        col("payer").alias("from_account"),
        col("payee").alias("account_id"),
        col("created_at").alias("in_at"),
        "amount",
        explode(array(hour, hour + PASS_THROUGH_WINDOW)).alias("hour"),
    )
    outflows_df = outgoing_df.select(
        col("id").alias("out_id"),
        col("payer").alias("account_id"),
        col("payee").alias("to_account"),
        col("created_at").alias("out_at"),
        "amount",
        hour.alias("hour"),
    )
    in_at, out_at = col("in_at"), col("out_at")
    return (
        salted_join(inflows_df, outflows_df, ["account_id", "amount", "hour"], "in_id")
        .where((out_at > in_at) & (out_at <= in_at + PASS_THROUGH_WINDOW))
        .select(
            "in_id",
            "out_id",
            "from_account",
            "account_id",
            "to_account",
            "amount",
            in_at,
            out_at,
        )
    )
