"""Pre-approved credit limits and the performance of subsequent loans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from counthouse.functions.money import percentage, sum_money
from counthouse.operators.asof import join_as_of
from counthouse.operators.latest import first_per_key
from counthouse.plans.lending.loans import is_bad, get_latest_loan_records
from counthouse.workspace import materialize

IMMEDIATE_CREDIT_CATEGORY = 32
RECENT_PREAPPROVAL_DAYS = 90


def with_latest_preapproval(loans: DataFrame, preapprovals: DataFrame) -> DataFrame:
    """Add `dt_pre_aprov`, the latest date on or before a loan's opening when the borrower had an
    available immediate credit limit, and `days_before`, the number of days between the two.
    """
    eligible = preapprovals.where(
        (col("c_categoria") == IMMEDIATE_CREDIT_CATEGORY)
        & (col("vl_risco_disponivel") > 0)
    ).select("c_nic", col("dt_processamento").alias("dt_pre_aprov"))
    joined = join_as_of(
        loans, eligible, ["c_nic"], row_time="dt_abertura", event_time="dt_pre_aprov"
    )
    return joined.withColumn("days_before", datediff("dt_abertura", "dt_pre_aprov"))


def get_loan_preapprovals(loans: DataFrame, preapprovals: DataFrame) -> DataFrame:
    """Return the latest pre-approval for each operation, borrower and opening date in the history."""
    originations = materialize(
        loans.select("num_operacao", "c_nic", "dt_abertura").distinct()
    )
    return with_latest_preapproval(originations, preapprovals)


def compute_performance_by_preapproval(
    loans: DataFrame, preapprovals: DataFrame
) -> DataFrame:
    """Compute the ever-bad rate by opening month and pre-approval status (recent, old or none).

    Loan attributes come from the earliest deduplicated record, which is closest to the credit decision.
    """
    deduplicated = get_latest_loan_records(
        loans, ["c_nic", "vl_emprestimo", "dt_abertura"]
    )
    ever_bad = (
        loans.where(is_bad())
        .select("num_operacao", lit(True).alias("went_bad"))
        .distinct()
    )
    originations = materialize(
        first_per_key(deduplicated, ["num_operacao"], ["dt_processamento"])
        .where(isnotnull("dt_abertura"))
        .join(ever_bad, "num_operacao", "left")
        .select("c_nic", "vl_emprestimo", "dt_abertura", "went_bad")
    )
    preapproval_status = (
        when(isnull("days_before"), "none")
        .when(col("days_before") <= RECENT_PREAPPROVAL_DAYS, "recent")
        .otherwise("old")
    )
    return (
        with_latest_preapproval(originations, preapprovals)
        .groupBy(
            trunc("dt_abertura", "month").alias("opening_month"),
            preapproval_status.alias("preapproval"),
        )
        .agg(
            count("*").alias("loans"),
            count("went_bad").alias("bad_loans"),
            sum_money("vl_emprestimo").alias("granted"),
        )
        .withColumn("bad_pct", percentage("bad_loans", "loans"))
    )
