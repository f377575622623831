"""Source data quality checks for issues that would silently drop or duplicate rows in marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, when

from counthouse.functions.columns import is_distinct_from
from counthouse.functions.dates import SENTINEL_DATE
from counthouse.functions.money import coalesce_zero, sum_money
from counthouse.operators.asof import join_as_of
from counthouse.operators.union import union_all
from counthouse.sources.catalog import Sources

# Business key per table as (ID column, date column). Tables without history have no date column.
BUSINESS_KEYS = {
    "operacoes_credito_cp_histo": ("num_operacao", "dt_processamento"),
    "nuc_histo": ("c_nuc", "dt_processamento"),
    "operacoes_margens_histo": ("num_operacao", "dt_referencia"),
    "a_resumo_nuc_fm": ("nuc", None),
}


def find_duplicate_business_keys(sources: Sources) -> DataFrame:
    """Return duplicate business keys. `distinct_rows` is 1 for exact duplicates and higher for conflicts."""
    return union_all(
        _find_duplicate_keys(sources.table(name), *key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in BUSINESS_KEYS.items()
    )


def _find_duplicate_keys(
    df: DataFrame, id_column: str, date_column: str | None
) -> DataFrame:
    key_date = col(date_column) if date_column else lit(None).cast("date")
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(
            col(id_column).cast("string").alias("key_id"), key_date.alias("key_date")
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def find_dates_without_unique_parameter(
    margins: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Return reporting dates without exactly one parameter row, with the affected margin.

    Assets on these dates would be dropped or duplicated by the parameter join.
    """
    margins_by_date = margins.where(isnotnull("dt_referencia")).groupBy("dt_referencia")
    parameter_counts = parameters.groupBy(
        col("dt_processamento").alias("dt_referencia")
    ).count()
    return (
        margins_by_date.agg(
            F.count("*").alias("margin_rows"),
            sum_money("vl_margem").alias("margin_affected"),
        )
        .join(parameter_counts, "dt_referencia", "left")
        .withColumn("parameter_rows", coalesce_zero("count"))
        .where("parameter_rows <> 1")
        .select("dt_referencia", "parameter_rows", "margin_rows", "margin_affected")
    )


def find_dates_without_weights(margins: DataFrame, weights: DataFrame) -> DataFrame:
    """Return reporting dates that have no risk weights, with the most recent earlier delivery date.

    Weights apply only on an exact date match. A delivery dated a few days early is therefore
    ignored, and every asset on the reporting date falls back to a prior or default weight.
    """
    margins_by_date = margins.where(isnotnull("dt_referencia")).groupBy("dt_referencia")
    margin_counts = margins_by_date.agg(F.count("*").alias("margin_rows"))
    delivery_dates = weights.select(
        col("dt_processamento").alias("last_delivery")
    ).distinct()
    return (
        join_as_of(
            margin_counts,
            delivery_dates,
            keys=[],
            row_time="dt_referencia",
            event_time="last_delivery",
        )
        .withColumn("days_old", datediff("dt_referencia", "last_delivery"))
        .where(is_distinct_from("last_delivery", "dt_referencia"))
    )


def profile_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return row, null, sentinel date, distinct and top-value counts per column and `by` group.

    Counts are exact and are derived from value frequencies computed in a single scan.
    """
    column_types = {name: data_type for name, data_type in df.dtypes if name not in by}
    date_columns = [
        name for name, data_type in column_types.items() if data_type == "date"
    ]
    frequencies = (
        df.select(*by, *(col(name).cast("string") for name in column_types))
        .unpivot(list(by), list(column_types), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    is_sentinel = col("column_name").isin(date_columns) & (
        value == SENTINEL_DATE.isoformat()
    )
    return frequencies.groupBy(*by, "column_name").agg(
        F.sum(count).alias("row_count"),
        coalesce_zero(F.sum(when(value.isNull(), count))).alias("null_count"),
        coalesce_zero(F.sum(when(is_sentinel, count))).alias("sentinel_count"),
        F.count(value).alias("distinct_count"),
        coalesce_zero(F.max(when(value.isNotNull(), count))).alias("top_count"),
    )
