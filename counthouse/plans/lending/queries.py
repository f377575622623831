"""Entry points for running the credit-risk jobs on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counthouse.functions.dates import month_end
from counthouse.plans import REPORTING_DATE
from counthouse.plans.lending import delinquency, population, portfolio, preapprovals
from counthouse.plans.lending.indicator import (
    BorrowerIndicator,
    count_loans_by_branch,
    rank_branches,
)
from counthouse.plans.lending.installments import get_last_installments
from counthouse.plans.lending.responsibility import build_branch_periods
from counthouse.plans.lending.risk_return import RiskReturnMart
from counthouse.sources.catalog import Sources
from counthouse.workspace import create_work_folder


def credit_ops_recent(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return loans opened within 180 days of the reporting date, with branch, labels and a row number."""
    return population.get_numbered_recent_loans(Sources(spark, data_dir), [day])


def credit_ops_enriched(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return recent non-restructured loans with their last installment number and pre-approval date."""
    sources = Sources(spark, data_dir)
    return population.enrich_recent_loans(
        population.get_numbered_recent_loans(sources, [day]), sources
    )


def borrower_detail_load(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the detail fact table after loading the previous month-end, then the reporting date twice."""
    sources = Sources(spark, data_dir)
    indicator = BorrowerIndicator(spark, create_work_folder(spark, "indicator"))
    for load_date in (month_end(day, -1), day, day):
        indicator.load_detail(sources, [load_date])
    return indicator.detail.read()


def borrower_monthly_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly bad rate of recent loans by branch, area, region and network."""
    indicator = BorrowerIndicator(spark, create_work_folder(spark, "indicator"))
    indicator.load_detail(Sources(spark, data_dir))
    indicator.refresh_monthly()
    return indicator.monthly_report()


def borrower_quarterly_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indicator pipeline end to end for every month-end and return the quarterly report."""
    indicator = BorrowerIndicator(spark, create_work_folder(spark, "indicator"))
    indicator.run(Sources(spark, data_dir))
    return indicator.quarterly_report()


def borrower_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loan rows excluded from the indicator by each rule or missing lookup."""
    return population.build_exclusion_funnel(Sources(spark, data_dir))


def branch_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches within their network by indicator value for each month-end."""
    sources = Sources(spark, data_dir)
    loans = population.exclude_restructured(
        population.get_recent_loans(sources, dates=None), sources
    )
    return rank_branches(
        count_loans_by_branch(population.with_hierarchy(loans, sources))
    )


def preapproval_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrower's latest eligible pre-approval as of each loan's opening date."""
    sources = Sources(spark, data_dir)
    return preapprovals.get_loan_preapprovals(sources.loans(), sources.preapprovals())


def preapproval_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan bad rates by pre-approval status (recent, old or none)."""
    sources = Sources(spark, data_dir)
    return preapprovals.compute_performance_by_preapproval(
        sources.loans(), sources.preapprovals()
    )


def installment_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last installment number for each loan."""
    sources = Sources(spark, data_dir)
    return get_last_installments(sources.global_loans(), sources.lookup("t_dia"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transition counts and rates between loan states."""
    return delinquency.compute_roll_rates(Sources(spark, data_dir).loans())


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's continuous periods of delinquency or litigation, with their outcomes."""
    return delinquency.find_delinquency_spells(Sources(spark, data_dir).loans())


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's current loans twelve months ahead using its transition rates."""
    return delinquency.project_loan_states(Sources(spark, data_dir).loans())


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative bad rate for each opening-month cohort."""
    return delinquency.compute_vintage_curves(Sources(spark, data_dir).loans())


def arrears_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts and outstanding balances by reporting date, product and arrears bucket."""
    return portfolio.compute_arrears_aging(Sources(spark, data_dir).loans())


def loan_book_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's monthly balance movement into new loans, increases, repayments and exits."""
    return portfolio.compute_book_movement(Sources(spark, data_dir).loans())


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure concentration across client units for each reporting date."""
    return portfolio.compute_concentration_metrics(Sources(spark, data_dir).loans())


def client_branch_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each client unit's branch assignments."""
    return build_branch_periods(Sources(spark, data_dir).unit_branches())


def loan_risk_return_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's monthly status, margin, risk-weighted assets, impairment and cumulative earnings."""
    mart = RiskReturnMart(spark, create_work_folder(spark, "risk-return"))
    mart.refresh(Sources(spark, data_dir))
    return mart.read()
