"""Monthly risk and return metrics per loan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last

from counthouse.functions.money import MONEY_TOTAL, coalesce_zero
from counthouse.plans.lending.loans import (
    LOAN_KEY,
    filter_month_end_records,
    get_latest_loan_records,
)
from counthouse.plans.profitability.staging import has_usable_key
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable


def build_risk_return(
    loans: DataFrame, margins: DataFrame, risk_weights: DataFrame
) -> DataFrame:
    """Return deduplicated month-end loan records with `margin`, risk-weighted assets (`rwa`) and `impairment`.

    Sources are aggregated by operation and date before joining to avoid fan-out.
    `impairment_charge` is the change since the loan's last non-null impairment, and `net_to_date` is
    the running total of its margins minus those charges.
    """
    margin_key = col("num_operacao").cast("string"), "dt_referencia"
    margin_totals = (
        margins.groupBy(*margin_key).agg(F.sum("vl_margem")).toDF(*LOAN_KEY, "margin")
    )
    risk_totals = (
        risk_weights.where(has_usable_key())
        .groupBy(*LOAN_KEY)
        .agg(F.sum("vl_rwa").alias("rwa"), F.sum("vl_imparidade").alias("impairment"))
    )
    loan_window = Window.partitionBy("num_operacao").orderBy("dt_processamento")
    impairment_charge = col("impairment") - last("impairment", ignorenulls=True).over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    net_to_date = F.sum(
        coalesce_zero("margin") - coalesce_zero("impairment_charge")
    ).over(loan_window)
    return (
        get_latest_loan_records(
            filter_month_end_records(loans),
            ["c_nuc", "c_produto", "c_situacao", "vl_devedor"],
        )
        .join(margin_totals, list(LOAN_KEY), "left")
        .join(risk_totals, list(LOAN_KEY), "left")
        .withColumn("impairment_charge", impairment_charge.cast(MONEY_TOTAL))
        .withColumn("net_to_date", net_to_date.cast(MONEY_TOTAL))
    )


class RiskReturnMart:
    """Persisted `build_risk_return` output for all loans. Readers see the old version until a refresh completes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def refresh(self, sources: Sources) -> None:
        self.table.overwrite(
            build_risk_return(
                sources.loans(), sources.margins(), sources.risk_weights()
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
