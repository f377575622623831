"""Entry points for running the models on a directory of source tables.

Scoring dates precede the end of the history so that results can be backtested against actual outcomes.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans import REPORTING_DATE
from counthouse.plans.models import (
    activity,
    anomalies,
    delinquency,
    offers,
    risk_weights,
    segments,
)
from counthouse.sources.catalog import Sources

SCORING_DATE = date(2025, 3, 31)
CAMPAIGN_DATE = date(2025, 2, 28)
FORECAST_START = datetime(2025, 6, 10, tzinfo=UTC)


def delinquency_model(
    spark: SparkSession, data_dir: str, day: date = SCORING_DATE
) -> DataFrame:
    """Predict the probability that each performing loan goes bad within three months."""
    return delinquency.score_loans(Sources(spark, data_dir).loans(), day)


def risk_weight_model(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Predict each operation's risk weight from earlier months and return it with the actual value."""
    sources = Sources(spark, data_dir)
    return risk_weights.predict_risk_weights(
        sources.margins(), sources.risk_weights(), day
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by account usage."""
    sources = Sources(spark, data_dir)
    return segments.with_segment(
        segments.compute_customer_usage(sources.accounts(), sources.transactions())
    )


def account_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's forecast and actual transaction counts for the next two weeks."""
    return activity.forecast_activity(
        Sources(spark, data_dir).transactions(), FORECAST_START
    )


def next_product_offers(
    spark: SparkSession, data_dir: str, day: date = CAMPAIGN_DATE
) -> DataFrame:
    """Recommend three products per client unit for the next campaign."""
    return offers.recommend_offers(
        offers.get_holdings(Sources(spark, data_dir).margins(), day)
    )


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction for amount, timing and payee anomalies relative to its account."""
    sources = Sources(spark, data_dir)
    return anomalies.score_transactions(sources.transactions(), sources.accounts())
