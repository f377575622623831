"""Compare month-end positions with those of the previous calendar month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, struct, when

from counthouse.functions.dates import month_end_after
from counthouse.functions.money import sum_money


def month_on_month(
    df: DataFrame, day: str, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum amounts per key for each month-end (`after`) and the previous month-end (`before`).

    Either struct is null if the key has no rows in that month. Each row is exploded into its own
    month and the next, which needs one shuffle with partial aggregation and no join.
    """

    def sum_period(is_in_period: Column) -> Column:
        sums = [sum_money(name, where=is_in_period).alias(name) for name in amounts]
        return when(bool_or(is_in_period), struct(*sums))

    is_before = col("_is_before")
    return (
        df.withColumn("_is_before", explode(array(lit(False), lit(True))))
        .withColumn(day, when(is_before, month_end_after(day, 1)).otherwise(col(day)))
        .groupBy(day, *keys)
        .agg(
            sum_period(is_before).alias("before"), sum_period(~is_before).alias("after")
        )
    )


def get_dates_after_first(df: DataFrame, day: str) -> DataFrame:
    """Return the distinct dates in `df` except the earliest, which has no prior date to compare with."""
    dates = df.select(day).distinct()
    return dates.where(col(day) > dates.agg(F.min(day)).scalar())
