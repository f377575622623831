"""Entry points for running the profitability jobs on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from counthouse.functions.dates import month_end
from counthouse.operators.union import union_all
from counthouse.plans import REPORTING_DATE
from counthouse.plans.profitability import controls, reports, revenue, staging
from counthouse.plans.profitability.fact import ProfitabilityFact, build_fact
from counthouse.sources.catalog import Sources
from counthouse.workspace import create_work_folder


def stg_client_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all client units for the revenue streams, with tax number, manager, branch and name."""
    return staging.stage_client_universe(Sources(spark, data_dir).units())


def margin_sequence(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the reporting date's margin rows, with tranches numbered for the join to risk weights."""
    return staging.sequence_margins(Sources(spark, data_dir).margins(), [day])


def rwa_current(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the latest risk-weight snapshot as of `day`, with sequence numbers and normalized codes."""
    weights = Sources(spark, data_dir).risk_weights()
    return staging.sequence_weights(staging.get_latest_delivery(weights, day))


def rwa_prior(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the fallback risk weights from the month-end two months before the reporting date."""
    weights = Sources(spark, data_dir).risk_weights()
    return staging.get_prior_weights(weights, [day]).drop("dt_processamento")


def active_margin_base(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return asset margins with mapped product, tax number and current risk weights, before any fallback."""
    sources = Sources(spark, data_dir)
    assets = revenue.of_known_units(
        revenue.build_weighted_assets(sources, [day]), sources
    )
    return assets.drop("vl_margem_passiva", "vl_margem_comissoes", "vl_capital_afecto")


def active_margin(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the asset revenue stream, with fallback and default weights and allocated capital."""
    sources = Sources(spark, data_dir)
    return revenue.of_known_units(revenue.build_asset_revenue(sources, [day]), sources)


def passive_margin(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the liability revenue stream: margins on deposits and funding."""
    sources = Sources(spark, data_dir)
    return revenue.of_known_units(
        revenue.build_liability_revenue(sources, [day]), sources
    )


def commission_revenue(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the commission revenue stream: fees that match the item and client unit lookups."""
    sources = Sources(spark, data_dir)
    return revenue.of_known_units(
        revenue.build_fee_revenue(sources, [day]), sources, with_tax_number=False
    )


def revenue_streams(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Union the three revenue streams so that fact table totals can be traced to their detail rows."""
    queries = {
        "asset": active_margin,
        "liability": passive_margin,
        "fee": commission_revenue,
    }
    return union_all(
        query(spark, data_dir, day).select(lit(name).alias("stream"), "*")
        for name, query in queries.items()
    )


def profitability_load(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Load the previous month-end, load and reload the reporting date, and return the fact table."""
    sources = Sources(spark, data_dir)
    fact = ProfitabilityFact(spark, create_work_folder(spark, "profitability"))
    for load_date in (month_end(day, -1), day, day):
        fact.load(sources, load_date)
    return fact.read()


def profitability_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the fact table, using each month-end's own weights, fallback and capital ratio."""
    fact = ProfitabilityFact(spark, create_work_folder(spark, "profitability"))
    fact.backfill(Sources(spark, data_dir))
    return fact.read()


def profitability_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue, capital and return on capital from branch level to the bank total."""
    sources = Sources(spark, data_dir)
    return reports.rollup_by_hierarchy(build_fact(sources), sources)


def client_profitability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client units by total revenue over the full history."""
    return reports.rank_clients(build_fact(Sources(spark, data_dir)))


def margin_volume_rate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's monthly margin change into new business, lost business, volume and rate effects."""
    return reports.build_volume_rate_bridge(Sources(spark, data_dir).margins())


def rwa_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assets by month, product and risk-weight source (current, prior or default)."""
    return controls.compute_weight_coverage(Sources(spark, data_dir))


def active_margin_single_fallback(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Compare booked asset margin and capital with the amounts from deduplicated fallback weights."""
    return controls.compute_fallback_inflation(Sources(spark, data_dir), [day])


def margin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client units whose margin or commission is dropped or duplicated in the fact table."""
    sources = Sources(spark, data_dir)
    return controls.reconcile_with_sources(build_fact(sources), sources)
