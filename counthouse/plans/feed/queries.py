"""Entry points that run the change feed jobs on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from counthouse.functions.columns import align_to_schema
from counthouse.functions.json_fields import read_field
from counthouse.functions.money import MONEY
from counthouse.operators.union import union_all
from counthouse.plans import EXTRACT_TIME
from counthouse.plans.feed import history, monitoring
from counthouse.plans.feed.decode import image_id
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable
from counthouse.workspace import create_work_folder

# Reporting date range of the deposit book (inclusive).
BOOK_FIRST_DAY = date(2025, 4, 1)
BOOK_LAST_DAY = date(2025, 6, 30)

# Common output schema for all extracted tables, and each table's column mapping to it.
EXTRACT_LISTING_SCHEMA = {
    "table_name": "string",
    "id": "bigint",
    "run_stamp": "string",
    "parent_id": "bigint",
    "label": "string",
    "money": MONEY,
    "created_at": "timestamp",
}
LISTING_COLUMN_MAPPING = {
    "customers": {"email": "label"},
    "accounts": {
        "customer_id": "parent_id",
        "account_type": "label",
        "balance": "money",
    },
    "transactions": {"account_id": "parent_id", "txn_type": "label", "amount": "money"},
}


def cdc_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that yield no record, including their raw value, and return the rejection reasons."""
    quarantine = StoredTable(spark, create_work_folder(spark, "quarantine"), ["reason"])
    quarantine.append(
        monitoring.find_rejected_messages(Sources(spark, data_dir).messages())
    )
    value_length = length("msg_value").alias("value_length")
    return quarantine.read().select("msg_id", "topic", "reason", value_length)


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed for each table, and when they were first seen."""
    return monitoring.detect_schema_drift(Sources(spark, data_dir).messages())


def cdc_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, redeliveries, out-of-order changes and lag per table."""
    return monitoring.compute_delivery_metrics(Sources(spark, data_dir).messages())


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every account, including intraday versions and deletes."""
    return history.build_account_versions(Sources(spark, data_dir).messages())


def customer_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of customer names and email addresses."""
    return history.build_customer_audit_trail(Sources(spark, data_dir).messages())


def daily_deposit_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day account counts and balances by account type and currency."""
    return history.build_deposit_book(
        Sources(spark, data_dir).messages(), BOOK_FIRST_DAY, BOOK_LAST_DAY
    )
