"""Entry points that run the approximate aggregations on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans.estimates import distinct_counts, distributions
from counthouse.sources.catalog import CHANGE_FEED_TABLE, Sources
from counthouse.workspace import create_work_folder


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts from one stored sketch per day."""
    sketches = distinct_counts.ActivitySketches(
        spark, create_work_folder(spark, "activity")
    )
    sketches.load(Sources(spark, data_dir).transactions())
    return sketches.active_accounts()


def approx_borrowers_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per quarter at every level of the organisation."""
    return distinct_counts.estimate_borrowers_by_level(Sources(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per week and transaction type."""
    return distributions.estimate_amount_quantiles(
        Sources(spark, data_dir).transactions()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot message keys in each change feed topic, with estimated counts."""
    return distributions.find_hot_keys(
        Sources(spark, data_dir).table(CHANGE_FEED_TABLE)
    )
