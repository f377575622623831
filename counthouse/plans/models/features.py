"""Shared feature engineering and regression helpers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, when

from counthouse.functions.columns import ColumnOrName, as_column
from counthouse.functions.money import coalesce_zero

# Small L2 penalty to prevent collinear features from making the fit singular.
RIDGE_PENALTY = 1e-4


def feature_vector(columns: Sequence[ColumnOrName]) -> Column:
    """Assemble numeric and boolean columns into a vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(coalesce_zero(as_column(column).cast("double")) for column in columns))
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def with_linear_prediction(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Regress `label` on `features` in one pass over `train_df` and add a `prediction` column to `df`."""
    return (
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        .fit(train_df)
        .transform(df)
    )
