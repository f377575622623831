"""Fill null values from a fallback source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from counthouse.operators.skew import join_lookup


def fill_nulls_from(
    df: DataFrame, fallback: DataFrame, keys: Sequence[str], when: Column
) -> DataFrame:
    """Fill nulls in rows that satisfy `when` from the `fallback` columns of the same name.

    Each such row appears once per matching fallback row, or once unchanged if none matches. Columns
    are coalesced independently, so a row may mix both sources. Other rows are unchanged.
    """
    join_condition = when
    for key in keys:
        join_condition &= col(key) == col(f"_fallback.{key}")
    coalesced_columns = {
        name: coalesce(name, f"_fallback.{name}")
        for name in fallback.columns
        if name not in keys
    }
    fallback_structs = fallback.select(struct(*fallback.columns).alias("_fallback"))
    return (
        join_lookup(df, fallback_structs, join_condition, "left")
        .withColumns(coalesced_columns)
        .drop("_fallback")
    )
