"""Exact monetary sums, and ratios that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from counthouse.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
RATE = "decimal(9,4)"


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts to two decimal places. Nulls count as 0, and an empty group returns 0."""
    if where is not None:
        amount = when(where, as_column(amount))
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator`, dividing last so that equal fractions give identical results."""
    return safe_divide(as_column(numerator) * 100.0, denominator)
