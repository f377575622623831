"""Streaming sessionization of account transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    sequence,
    to_date,
    window,
)

from counthouse.functions.money import sum_money
from counthouse.streaming.job import MicroBatch, StreamJob

SESSION_GAP = timedelta(minutes=30)
SESSION_COLUMNS = (
    "account_id",
    "first_at",
    "last_at",
    "transaction_count",
    "total_amount",
)


class AccountSessions(StreamJob):
    """Groups a stream of transactions into sessions separated by more than `gap` of inactivity.

    To limit skew, each micro-batch is pre-aggregated by account and tumbling window of length `gap`,
    which bounds a hot account's row count by the number of windows. These partial sessions are then
    merged with each other and with stored sessions within `gap`. Sessions are partitioned by start
    and end date, so a batch reads only partitions whose date range is within `gap` of one of its rows.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = self._keyed_table(
            "sessions", "began_on", "ended_on", keys=["account_id", "first_at"]
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(isnotnull("created_at")).selectExpr(
            "account_id",
            "created_at AS first_at",
            "created_at AS last_at",
            "1 AS transaction_count",
            "amount AS total_amount",
        )

    def condense(self, df: DataFrame) -> DataFrame:
        tumbling_window = window("first_at", f"{self.gap.total_seconds()} seconds")
        return _merge_sessions(df.groupBy("account_id", tumbling_window))

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.sessions):
            return
        candidates_df = self._sessions_in_reach(batch)
        merged_df = self._unite(batch.rows.unionByName(candidates_df))
        self.sessions.upsert(
            _with_session_dates(merged_df),
            _with_session_dates(candidates_df),
            batch.notes,
        )

    def _sessions_in_reach(self, batch: MicroBatch) -> DataFrame:
        if not self.sessions.exists():
            return batch.rows.limit(0)
        lower_bound = col("first_at") - self.gap
        upper_bound = col("last_at") + self.gap
        days_df = batch.rows.select(
            explode(sequence(to_date(lower_bound), to_date(upper_bound)))
        )
        days = [day.isoformat() for (day,) in days_df.distinct().collect()]
        partitions = {
            span
            for span in self.sessions.partitions()
            if any(span[0] <= day <= span[1] for day in days)
        }
        bounds_df = batch.rows.groupBy("account_id").agg(
            F.min(lower_bound).alias("reach_from"), F.max(upper_bound).alias("reach_to")
        )
        return (
            batch.related(self.sessions.read(partitions), "account_id")
            .join(bounds_df, "account_id")
            .where("last_at >= reach_from AND first_at <= reach_to")
            .select(*SESSION_COLUMNS)
        )

    def _unite(self, partial_sessions_df: DataFrame) -> DataFrame:
        account_window = Window.partitionBy("account_id").orderBy("first_at", "last_at")
        prev_max_end = F.max("last_at").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = partial_sessions_df.withColumn(
            "after_pause", col("first_at") > prev_max_end + self.gap
        ).withColumn("session", count_if("after_pause").over(account_window))
        return _merge_sessions(sessionized_df.groupBy("account_id", "session"))

    def result(self) -> DataFrame:
        return self.sessions.read().select(*SESSION_COLUMNS)


def _with_session_dates(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumns(
        {"began_on": to_date("first_at"), "ended_on": to_date("last_at")}
    )


def _merge_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("transaction_count").alias("transaction_count"),
        sum_money("total_amount").alias("total_amount"),
    ).select(*SESSION_COLUMNS)
