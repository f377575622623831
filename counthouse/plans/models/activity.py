"""Forecast each account's transaction count for the next two weeks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expm1, greatest, lit, log1p

from counthouse.functions.dates import to_utc
from counthouse.plans.models.features import (
    clamp,
    feature_vector,
    with_linear_prediction,
)
from counthouse.workspace import materialize

FORECAST_PERIOD = timedelta(days=14)
LOOKBACK_PERIODS = 4


def forecast_activity(transactions: DataFrame, start: datetime) -> DataFrame:
    """Return a `forecast` for the two weeks from `start` for each previously active account.

    The regression is trained with a cutoff two weeks earlier. Counts are log-transformed so that low-
    and high-volume accounts carry equal weight. `recent_count` and `actual_count` are the transaction
    counts for the two weeks before and after `start`; `actual_count` is not used in the forecast.
    """
    start = to_utc(start)
    accounts = _build_account_features(transactions, start)
    train_df = materialize(
        _build_account_features(transactions, start - FORECAST_PERIOD).select(
            "features", "label"
        )
    )

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # The labels have no variance, so fall back to the count for the last two weeks.
        forecast = col("recent_count").cast("double")
    else:
        accounts = with_linear_prediction(accounts, train_df)
        forecast = greatest(expm1("prediction"), lit(0.0))
    return accounts.select(
        "account_id", "recent_count", "actual_count", forecast.alias("forecast")
    )


def _build_account_features(transactions: DataFrame, start: datetime) -> DataFrame:
    """Build each account's `features` from activity before `start` and its `label` from the next period."""
    ts = col("created_at")

    def count_between(from_offset: int, to_offset: int) -> Column:
        return count_if(
            (ts >= start + from_offset * FORECAST_PERIOD)
            & (ts < start + to_offset * FORECAST_PERIOD)
        )

    observed_periods = (lit(start) - col("first_at")).cast(
        "bigint"
    ) / FORECAST_PERIOD.total_seconds()
    avg_count = col("remembered_count") / LOOKBACK_PERIODS
    features = [
        log1p("recent_count"),
        log1p(avg_count),
        # Average over only the periods since the first transaction, which raises the rate for new accounts.
        log1p(col("remembered_count") / clamp(observed_periods, 1, LOOKBACK_PERIODS)),
        # Nonlinear term to adjust the fit for small, noisy counts.
        1 / (1 + avg_count),
    ]
    return (
        transactions.where(ts < start + FORECAST_PERIOD)
        .groupBy("account_id")
        .agg(
            F.min(ts).alias("first_at"),
            count_between(-LOOKBACK_PERIODS, 0).alias("remembered_count"),
            count_between(-1, 0).alias("recent_count"),
            count_between(0, 1).alias("actual_count"),
        )
        .where(col("first_at") < start)
        .withColumns(
            {"features": feature_vector(features), "label": log1p("actual_count")}
        )
    )
