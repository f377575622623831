"""Entry points that run each streaming job over all available data in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from counthouse.sources.catalog import Sources
from counthouse.streaming.account_mirror import AccountMirror
from counthouse.streaming.account_sessions import AccountSessions
from counthouse.streaming.account_snapshots import AccountSnapshots
from counthouse.streaming.hourly_totals import HourlyTotals
from counthouse.streaming.pass_through import PassThroughTransfers
from counthouse.streaming.settlement_times import SettlementTimes
from counthouse.streaming.velocity_alerts import VelocityAlerts
from counthouse.workspace import create_work_folder


def stream_account_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the accounts table, applying updates and deletes in log order."""
    job = AccountMirror(spark, create_work_folder(spark, "mirror"))
    return job.catch_up(Sources(spark, data_dir).message_stream())


def stream_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily SCD Type 2 account snapshot from the CDC stream."""
    job = AccountSnapshots(spark, create_work_folder(spark, "snapshots"))
    return job.catch_up(Sources(spark, data_dir).message_stream())


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum new transactions by hour and type, deduplicating redelivered messages."""
    job = HourlyTotals(spark, create_work_folder(spark, "totals"))
    return job.catch_up(Sources(spark, data_dir).message_stream())


def stream_settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the outcome and resolution time of pending transactions, including unresolved ones."""
    job = SettlementTimes(spark, create_work_folder(spark, "settlements"))
    return job.catch_up(Sources(spark, data_dir).message_stream())


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's transactions, splitting on gaps of more than 30 minutes."""
    job = AccountSessions(spark, create_work_folder(spark, "sessions"))
    return job.catch_up(Sources(spark, data_dir).transaction_stream())


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-hour windows in which an account's payment count or total is unusually high."""
    job = VelocityAlerts(spark, create_work_folder(spark, "alerts"))
    return job.catch_up(Sources(spark, data_dir).transaction_stream())


def stream_pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer pairs where the same amount enters and leaves an account within an hour."""
    job = PassThroughTransfers(spark, create_work_folder(spark, "pass-through"))
    return job.catch_up(Sources(spark, data_dir).transaction_stream())
