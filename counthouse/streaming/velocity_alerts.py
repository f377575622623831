"""Alert on accounts with an unusually high outgoing payment count or total within an hour."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    when,
    window,
)

from counthouse.functions.dates import explode_days_within
from counthouse.functions.money import sum_money
from counthouse.functions.transactions import TRANSFER, WITHDRAWAL
from counthouse.operators.upsert import merge
from counthouse.streaming.job import MicroBatch, StreamJob
from counthouse.workspace import materialize

WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "15 minutes"


class VelocityAlerts(StreamJob):
    """Monitors a transaction stream using one-hour windows that slide every 15 minutes.

    Only aggregates per account and 15-minute bucket are stored. Each micro-batch re-aggregates
    the windows it affects and inserts, updates or deletes their alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        count_limit: int = 5,
        amount_limit: Decimal = Decimal("2500.00"),
    ):
        super().__init__(spark, folder)
        self.count_limit = count_limit
        self.amount_limit = amount_limit
        self.alerts = self._table("alerts", "month")
        self.quarters = self._table("quarters", "day")

    def select(self, stream: DataFrame) -> DataFrame:
        is_payment = col("txn_type").isin(WITHDRAWAL, TRANSFER) & isnotnull(
            "created_at"
        )
        return stream.where(is_payment).select("account_id", "created_at", "amount")

    def condense(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                "account_id",
                window("created_at", SLIDE_DURATION)["start"].alias("quarter"),
            )
            .agg(count("*").alias("payments"), sum_money("amount").alias("amount"))
            .withColumn("day", to_date("quarter"))
        )

    def apply(self, batch: MicroBatch) -> None:
        # `quarters` is published last so that a retry does not read this batch as existing data.
        if batch.is_new_to(self.alerts):
            changes_df = materialize(self._changed_alerts(batch))
            merge(
                self.alerts,
                changes_df.where(isnotnull("reason")),
                keys=["account_id", "period_start"],
                deletes=changes_df.where(isnull("reason")),
                notes=batch.notes,
            )
        if batch.is_new_to(self.quarters):
            self.quarters.append(batch.rows, batch.notes)

    def _changed_alerts(self, batch: MicroBatch) -> DataFrame:
        """Return affected windows with an active alert, or a null `reason` if their alert cleared."""
        new_df = batch.rows
        days_df = new_df.select(
            explode_days_within("quarter", timedelta(hours=1)).alias("day")
        )
        existing_df = batch.related(
            self.quarters.read_like(new_df, self.quarters.partitions_of(days_df)),
            "account_id",
        )
        was_known = col("was_known")
        return (
            new_df.withColumn("was_known", lit(False))
            .unionByName(existing_df.withColumn("was_known", lit(True)))
            .groupBy(
                "account_id",
                window("quarter", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                    "period_start"
                ),
            )
            .agg(
                F.sum("payments").alias("payment_count"),
                sum_money("amount").alias("total_amount"),
                F.sum(when(was_known, col("payments")).otherwise(0)).alias(
                    "known_count"
                ),
                sum_money("amount", where=was_known).alias("known_amount"),
            )
            .where("payment_count > known_count")
            .withColumn("reason", self._reason("payment_count", "total_amount"))
            .where(
                isnotnull("reason")
                | isnotnull(self._reason("known_count", "known_amount"))
            )
            .withColumn("month", trunc("period_start", "month"))
            .drop("known_count", "known_amount")
        )

    def _reason(self, count_col: str, amount_col: str) -> Column:
        is_high_count = col(count_col) >= self.count_limit
        is_high_amount = col(amount_col) >= self.amount_limit
        return (
            when(is_high_count & is_high_amount, "both")
            .when(is_high_count, "count")
            .when(is_high_amount, "amount")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("month")
