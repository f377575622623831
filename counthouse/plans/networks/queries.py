"""Entry points for running the network analyses on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans import REPORTING_DATE
from counthouse.plans.networks import borrowers, transfers
from counthouse.sources.catalog import Sources


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the account transfer graph."""
    return transfers.find_payment_networks(Sources(spark, data_dir).transactions())


def transfer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their amount-weighted PageRank in the transfer graph."""
    return transfers.compute_account_pagerank(Sources(spark, data_dir).transactions())


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that funds from a reversed deposit could have reached within six transfers."""
    return transfers.trace_reversed_deposits(Sources(spark, data_dir).transactions())


def refinance_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loan through its renewals to the root loan and its original opening date."""
    return borrowers.resolve_renewal_chains(Sources(spark, data_dir).loans())


def connected_client_groups(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Group client units linked by shared persons or joint loans and compute each group's exposure."""
    return borrowers.find_connected_groups(Sources(spark, data_dir).loans(), day)
