"""Entry points for running warehouse jobs on a directory of source tables."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from counthouse.functions.columns import align_to_schema
from counthouse.functions.dates import start_of_day
from counthouse.operators.union import union_all
from counthouse.plans import EXTRACT_TIME
from counthouse.plans.feed.raw import build_raw_from_feed
from counthouse.plans.warehouse import reports, staging
from counthouse.plans.warehouse.staging import (
    ACCOUNTS,
    CUSTOMERS,
    TRANSACTIONS,
    StagingEntity,
)
from counthouse.plans.warehouse.summary import TransactionSummary
from counthouse.sources.catalog import CHANGE_FEED_TABLE, Sources
from counthouse.workspace import materialize, create_work_folder

FIRST_FACT_RUN = datetime(2025, 6, 1, tzinfo=UTC)
DAILY_RUNS = (date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 1))
RETRIED_RUN = date(2025, 6, 30)

# An erasure deletes the same rows from these tables as from the dimensions.
MIRRORING_TABLES = (
    "customers_snapshot",
    "accounts_snapshot",
)

# Shared output schema for listing staged customers and accounts.
STAGED_LISTING_SCHEMA = {
    **dict.fromkeys(("table_name", "record_id", "origin"), "string"),
    "lsn": "bigint",
    **dict.fromkeys(
        ("first_name", "last_name", "email", "customer_id", "account_type"), "string"
    ),
    "balance": "double",
    "currency": "string",
    "created_at": "timestamp",
}


def get_feed_end_time(sources: Sources) -> datetime:
    """Return the midnight after the last message, the first run time that includes the whole feed."""
    last_message_date = (
        sources.table(CHANGE_FEED_TABLE).agg(to_date(F.max("msg_ts"))).first()[0]
    )
    return start_of_day(
        (last_message_date or datetime.now(UTC).date()) + timedelta(days=1)
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each customer in the CDC feed."""
    return staging.stage_customers(
        build_raw_from_feed(Sources(spark, data_dir).messages(), ["customers"])
    )


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each account in the CDC feed."""
    return staging.stage_accounts(
        build_raw_from_feed(Sources(spark, data_dir).messages(), ["accounts"])
    )


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed transaction records in the CDC feed, including duplicates."""
    raw = build_raw_from_feed(Sources(spark, data_dir).messages(), ["transactions"])
    return staging.stage_transactions(raw)
