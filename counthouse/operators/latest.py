"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first

from counthouse.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`, which should have no ties. Null keys form a group.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    This does not apply to the direct output of a join on the same key; use an aggregation there.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_columns` values per key, treating null as greatest."""
    return first_per_key(df, keys, [desc_nulls_first(name) for name in order_columns])
