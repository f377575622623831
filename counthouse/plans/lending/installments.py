"""Derive each loan's installment count from its month-end history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, max_by, struct, when

from counthouse.functions.dates import SENTINEL_DATE
from counthouse.functions.money import coalesce_zero
from counthouse.operators.skew import join_lookup


def get_last_installments(loans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the `first_installment` date and last installment number for each loan with installments.

    A loan's entries are its distinct combinations of reporting date, origination date and status on
    the calendar's month-ends since the first installment. `num_ult_prest` is the rank of the
    latest entry by date, derived from per-date counts to avoid ranking individual rows.
    """
    installment_date = when(col("dt_ult_prest") > SENTINEL_DATE, col("dt_ult_prest"))
    entries_per_date = (
        loans.where(isnotnull("num_operacao"))
        .groupBy("num_operacao", "dt_processamento")
        .agg(
            F.min(installment_date).alias("installment"),
            count_distinct(struct("dt_abertura", "c_situacao")).alias("entries"),
        )
    )
    month_ends = calendar.select(col("prox_fim_mes").alias("month_end")).distinct()
    eligible_date = when(col("month_end") >= col("first_installment"), col("month_end"))
    total_entries = F.sum(when(isnotnull(eligible_date), col("entries")))
    latest_entry_rank = total_entries - max_by("entries", eligible_date) + 1
    return (
        join_lookup(
            entries_per_date,
            month_ends,
            col("dt_processamento") == col("month_end"),
            "left",
        )
        .withColumn(
            "first_installment",
            F.min("installment").over(Window.partitionBy("num_operacao")),
        )
        .where(isnotnull("first_installment"))
        .groupBy("num_operacao", "first_installment")
        .agg(coalesce_zero(latest_entry_rank).cast("int").alias("num_ult_prest"))
    )
