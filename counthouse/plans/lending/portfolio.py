"""Loan portfolio metrics: arrears aging, balance movement and concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, isnotnull, when

from counthouse.functions.columns import holds
from counthouse.functions.dates import SENTINEL_DATE
from counthouse.functions.money import safe_divide, sum_money
from counthouse.operators.ordered import OrderedGroups
from counthouse.operators.periods import get_dates_after_first, month_on_month
from counthouse.plans.lending.loans import (
    filter_month_end_records,
    get_latest_loan_records,
)

# Inclusive upper bound on days past due for each bucket; anything higher is over_180.
ARREARS_BUCKETS = {"d0_30": 30, "d31_60": 60, "d61_90": 90, "d91_180": 180}
TOP_N_EXPOSURES = 20


def compute_arrears_aging(loans: DataFrame) -> DataFrame:
    """Aggregate loan counts and outstanding balances by reporting date, product and arrears bucket."""
    days_past_due = datediff("dt_processamento", "dt_ini_incump")
    bucket = when(
        ~holds((col("dt_ini_incump") > SENTINEL_DATE) & (days_past_due >= 0)), "none"
    )
    for name, max_days in ARREARS_BUCKETS.items():
        bucket = bucket.when(days_past_due <= max_days, name)
    product_balance = F.sum("owed").over(
        Window.partitionBy("dt_processamento", "c_produto")
    )
    return (
        get_latest_loan_records(loans, ["c_produto", "vl_devedor", "dt_ini_incump"])
        .groupBy(
            "dt_processamento",
            "c_produto",
            bucket.otherwise("over_180").alias("bucket"),
        )
        .agg(count("*").alias("loans"), sum_money("vl_devedor").alias("owed"))
        .withColumn("owed_share", safe_divide("owed", product_balance))
    )


def compute_book_movement(loans: DataFrame) -> DataFrame:
    """Reconcile each product's outstanding balance between consecutive month-ends.

    closing = opening + entered + increased - repaid - exited. A loan that changes product
    counts as an exit from the old product and an entry into the new one.
    """
    month_end_records = filter_month_end_records(loans)
    positions = month_on_month(
        get_latest_loan_records(month_end_records, ["c_produto", "vl_devedor"]),
        day="dt_processamento",
        keys=["c_produto", "num_operacao"],
        amounts=["vl_devedor"],
    )
    opening = col("before.vl_devedor")
    closing = col("after.vl_devedor")
    movements = positions.groupBy("dt_processamento", "c_produto").agg(
        sum_money(opening).alias("opening"),
        sum_money(closing, where=opening.isNull()).alias("entered"),
        sum_money(closing - opening, where=closing > opening).alias("increased"),
        sum_money(opening - closing, where=closing < opening).alias("repaid"),
        sum_money(opening, where=closing.isNull()).alias("exited"),
        sum_money(closing).alias("closing"),
    )
    comparison_dates = get_dates_after_first(month_end_records, "dt_processamento")
    return movements.join(comparison_dates, "dt_processamento", "left_semi")


def compute_concentration_metrics(loans: DataFrame) -> DataFrame:
    """Compute exposure concentration across client units: top shares, Herfindahl index and Gini coefficient."""
    exposures = (
        get_latest_loan_records(loans, ["c_nuc", "vl_devedor"])
        .where(isnotnull("c_nuc"))
        .groupBy("dt_processamento", "c_nuc")
        .agg(sum_money("vl_devedor").alias("exposure"))
        .where("exposure > 0")
    )
    sorted_exposures = OrderedGroups.of_few(
        exposures, ["dt_processamento"], [desc("exposure"), "c_nuc"]
    )
    exposure, rank = col("exposure"), col("place")
    unit_count = count("*")
    total_exposure = sum_money(exposure)
    # Ranks are in descending order of exposure. Decimal arithmetic gives exactly 0 for equal exposures.
    gini_numerator = (unit_count + 1) * total_exposure - 2 * F.sum(rank * exposure)
    return (
        sorted_exposures.with_row_number("place")
        .to_frame()
        .groupBy("dt_processamento")
        .agg(
            unit_count.alias("unit_count"),
            total_exposure.alias("total_owed"),
            safe_divide(F.max(exposure), total_exposure).alias("largest_share"),
            safe_divide(
                sum_money(exposure, where=rank <= TOP_N_EXPOSURES), total_exposure
            ).alias("top20_share"),
            safe_divide(F.sum(F.pow(exposure, 2)), F.pow(total_exposure, 2)).alias(
                "hhi"
            ),
            safe_divide(gini_numerator, unit_count * total_exposure).alias("gini"),
        )
    )
