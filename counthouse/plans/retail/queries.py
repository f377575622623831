"""Entry points for running retail reports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans import EXTRACT_TIME
from counthouse.plans.retail import customers, duplicates, statements
from counthouse.sources.catalog import Sources


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of every account, with both sides of each transfer and a running net flow."""
    return statements.build_statement_lines(Sources(spark, data_dir).transactions())


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed transactions that duplicate another within a minute, as candidates for reversal."""
    return statements.find_duplicate_orders(Sources(spark, data_dir).transactions())


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's account count, balance, cash flows, last activity and dormancy status."""
    sources = Sources(spark, data_dir)
    return customers.build_customer_overview(
        sources.customers(), sources.accounts(), sources.transactions(), EXTRACT_TIME
    )


def customer_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly share of active customers for each monthly signup cohort."""
    sources = Sources(spark, data_dir)
    return customers.compute_cohort_activity(
        sources.customers(), sources.accounts(), sources.transactions()
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer records with the same mailbox or a similar name."""
    return duplicates.find_duplicate_pairs(Sources(spark, data_dir).customers())


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of likely duplicate customer records, as candidates for merging."""
    return duplicates.find_duplicate_groups(Sources(spark, data_dir).customers())
