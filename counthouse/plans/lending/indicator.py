"""The borrower-profile indicator: the share of recently originated loans that are delinquent or in litigation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    rank,
    when,
)

from counthouse.functions.dates import ReportingDates, month_end_after
from counthouse.functions.money import percentage
from counthouse.operators.rollup import roll_up
from counthouse.operators.upsert import delete_insert
from counthouse.plans.lending.loans import is_bad
from counthouse.plans.lending.population import (
    BORROWER_PROFILE_INDICATOR,
    build_detail_fact,
)
from counthouse.plans.organisation import (
    LABELLED_LEVELS,
    LABELLED_PATH_COLUMNS,
    PATH_COLUMNS,
)
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable

DETAIL_KEY = ("c_indicador", "dt_processamento", "num_operacao")
MONTHLY_KEY = ("c_periodo", "dt_processamento", "c_indicador")
COUNT_COLUMNS = ("numoper_total", "numoper_irreg")
MEASURES = ("c_indicador", *COUNT_COLUMNS, "vl_indicador")


class BorrowerIndicator:
    """Maintains the indicator's three tables: loan detail by reporting date, and monthly and quarterly aggregates."""

    def __init__(self, spark: SparkSession, path: str):
        self.detail = StoredTable(
            spark, f"{path}/detail", partition_by=["dt_processamento"]
        )
        self.monthly = StoredTable(spark, f"{path}/monthly")
        self.quarterly = StoredTable(spark, f"{path}/quarterly")

    def run(self, sources: Sources, dates: ReportingDates = None) -> None:
        """Run all stages in order. Safe to rerun after an interruption at any stage."""
        self.load_detail(sources, dates)
        self.refresh_monthly()
        self.refresh_quarterly()

    def load_detail(self, sources: Sources, dates: ReportingDates = None) -> None:
        """Upsert the loan detail rows for the given reporting dates using delete-insert."""
        delete_insert(self.detail, build_detail_fact(sources, dates), DETAIL_KEY)

    def refresh_monthly(self) -> None:
        self.monthly.overwrite(compute_monthly_indicator(self.detail.read()))

    def refresh_quarterly(self) -> None:
        self.quarterly.overwrite(compute_quarterly_indicator(self.monthly.read()))

    def monthly_report(self) -> DataFrame:
        sort_columns = ("c_periodo", "dt_processamento", "c_nivel", *PATH_COLUMNS)
        return self.monthly.read().orderBy(*map(asc_nulls_last, sort_columns))

    def quarterly_report(self) -> DataFrame:
        return self.quarterly.read().orderBy(
            *map(asc_nulls_last, ("c_periodo", "c_nivel", *PATH_COLUMNS))
        )


def count_loans_by_branch(detail: DataFrame) -> DataFrame:
    """Count distinct loans and distinct bad loans per date and branch."""
    distinct_loans = (
        detail.where(col("c_indicador") == BORROWER_PROFILE_INDICATOR)
        .groupBy(*MONTHLY_KEY, *LABELLED_PATH_COLUMNS, "num_operacao")
        .agg(bool_or(is_bad()).alias("is_bad"))
    )
    return distinct_loans.groupBy(*MONTHLY_KEY, *LABELLED_PATH_COLUMNS).agg(
        count("num_operacao").alias("numoper_total"),
        count_if(col("is_bad") & isnotnull("num_operacao")).alias("numoper_irreg"),
    )


def compute_monthly_indicator(detail: DataFrame) -> DataFrame:
    """Compute the indicator per date at all four levels of the organisation.

    Higher levels sum the branch counts, so a loan held by two branches is counted twice at those levels.
    """
    aggregations = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return (
        roll_up(
            count_loans_by_branch(detail),
            MONTHLY_KEY,
            LABELLED_LEVELS,
            aggregations,
            level_column="c_nivel",
        )
        .withColumn("vl_indicador", percentage("numoper_irreg", "numoper_total"))
        .select(
            "c_periodo",
            "dt_processamento",
            "c_nivel",
            *LABELLED_PATH_COLUMNS,
            *MEASURES,
        )
    )


def compute_quarterly_indicator(monthly: DataFrame) -> DataFrame:
    """Sum the counts per quarter. The indicator is the unweighted mean of monthly values, not a recomputed ratio."""
    return (
        monthly.where(col("c_indicador") == BORROWER_PROFILE_INDICATOR)
        .groupBy("c_periodo", "c_nivel", *LABELLED_PATH_COLUMNS, "c_indicador")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            avg("vl_indicador").alias("vl_indicador"),
        )
    )


def rank_branches(branch_counts: DataFrame) -> DataFrame:
    """Rank the output of `count_loans_by_branch` by bad rate within each network and date.

    Each row also includes the network's rate and the branch's rate for the previous month.
    """
    network_window = Window.partitionBy("dt_processamento", "c_rede")
    branch_window = Window.partitionBy("c_rede", "c_orgao_resp").orderBy(
        "dt_processamento"
    )
    is_consecutive = lag("dt_processamento").over(branch_window) == month_end_after(
        "dt_processamento", -1
    )
    return (
        branch_counts.groupBy("dt_processamento", "c_rede", "c_orgao_resp")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .where("numoper_total > 0")
        .withColumn("branch_pct", percentage("numoper_irreg", "numoper_total"))
        .withColumns(
            {
                "network_pct": percentage(
                    F.sum("numoper_irreg").over(network_window),
                    F.sum("numoper_total").over(network_window),
                ),
                "previous_pct": when(
                    is_consecutive, lag("branch_pct").over(branch_window)
                ),
                "risk_rank": rank().over(network_window.orderBy(desc("branch_pct"))),
            }
        )
    )
