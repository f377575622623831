"""Entry points for running data quality checks on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans.feed.decode import images
from counthouse.plans.feed.raw import build_raw_from_feed
from counthouse.plans.profitability.fact import build_fact, find_duplicate_fact_keys
from counthouse.plans.quality import deliveries, marts, raw_records
from counthouse.plans.warehouse.queries import get_feed_end_time
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable
from counthouse.workspace import materialize, create_work_folder


def dq_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records missing a value required by the operational schema."""
    return raw_records.find_missing_fields(images(Sources(spark, data_dir).messages()))


def dq_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that violate the check constraints on balances and amounts."""
    return raw_records.find_constraint_violations(
        images(Sources(spark, data_dir).messages())
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and account IDs that raw records reference but that never reached the warehouse."""
    return raw_records.find_foreign_key_violations(
        images(Sources(spark, data_dir).messages())
    )


def dq_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails shared by multiple customers in the CDC feed, despite the unique constraint."""
    return raw_records.find_duplicate_emails(
        build_raw_from_feed(Sources(spark, data_dir).messages(), ["customers"])
    )


def dq_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the text fields of raw records against the schema's length limits."""
    violations_table = StoredTable(spark, create_work_folder(spark, "overlong-values"))
    return raw_records.check_text_lengths(
        images(Sources(spark, data_dir).messages()), violations_table
    )


def fill_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw account and transaction records with the operational schema's defaults applied."""
    return raw_records.with_defaults(images(Sources(spark, data_dir).messages()))


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate business keys in the source tables, distinguishing exact duplicates from conflicts."""
    return deliveries.find_duplicate_business_keys(Sources(spark, data_dir))


def dq_single_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting dates without exactly one capital ratio."""
    sources = Sources(spark, data_dir)
    parameters = sources.lookup("rentabilidade_be_param")
    return deliveries.find_dates_without_unique_parameter(sources.margins(), parameters)


def dq_weight_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting dates without a risk weight delivery for that exact date."""
    sources = Sources(spark, data_dir)
    return deliveries.find_dates_without_weights(
        sources.margins(), sources.risk_weights()
    )


def dq_profitability_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, client unit, product) keys in the profitability fact table."""
    return find_duplicate_fact_keys(build_fact(Sources(spark, data_dir)))


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every loan column per reporting date to help detect bad deliveries."""
    return deliveries.profile_columns(
        Sources(spark, data_dir).loans(), by=["dt_processamento"]
    )
