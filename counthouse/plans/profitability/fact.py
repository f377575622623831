"""The profitability fact table: revenue and allocated capital per date, client unit and product."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from counthouse.functions.dates import ReportingDates, month_end, month_ends
from counthouse.functions.money import MONEY_TOTAL, coalesce_zero, sum_money
from counthouse.operators.checks import find_duplicate_keys
from counthouse.operators.skew import join_lookup
from counthouse.operators.upsert import delete_insert
from counthouse.plans.profitability.revenue import union_revenue_streams
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

FACT_KEY = ("dt_processamento", "nuc", "cod_produto")

# Maps each revenue column in the fact table to the stream column it sums.
REVENUE_COLUMNS = {
    "mrg_fin_act": "vl_margem",
    "mrg_fin_pass": "vl_margem_passiva",
    "mrg_comissao": "vl_margem_comissoes",
}


def build_fact(
    sources: Sources, dates: ReportingDates = None, single_fallback: bool = False
) -> DataFrame:
    """Build the fact table for the given dates, also grouped by the month in which revenue was earned.

    A stream row counts once per matching row in the unit lookup, and the fact table looks up unit
    and product again. Instead of three row-level joins, the streams are aggregated first and the
    totals are multiplied by the join fan-out, so units with many rows cause no join skew.
    """
    totals = (
        union_revenue_streams(sources, dates, single_fallback)
        .groupBy(
            col("dt_referencia").alias("dt_processamento"),
            col("c_mes").alias("cod_anomes"),
            col("c_nuc").alias("nuc"),
            col("c_produto").alias("cod_produto"),
        )
        .agg(
            *(
                sum_money(stream_column).alias(name)
                for name, stream_column in REVENUE_COLUMNS.items()
            ),
            coalesce_zero(F.sum("vl_capital_afecto")).alias("cpa"),
        )
    )
    unit_counts = sources.units().groupBy("nuc").agg(count("*").alias("unit_listings"))
    product_counts = (
        sources.lookup("l_produto")
        .groupBy(col("c_produto").alias("cod_produto"))
        .agg(count("*").alias("product_listings"))
    )
    fan_out = expr("unit_listings * unit_listings * product_listings")
    return join_lookup(
        join_lookup(totals, product_counts, "cod_produto"), unit_counts, "nuc"
    ).select(
        "dt_processamento",
        "cod_anomes",
        "nuc",
        "cod_produto",
        *(
            (col(name) * fan_out).cast(MONEY_TOTAL).alias(name)
            for name in REVENUE_COLUMNS
        ),
        (col("cpa") * fan_out).alias("cpa"),
        lit(None).cast("string").alias("origem_info"),
    )


def find_duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """Find duplicate (date, unit, product) keys, such as those caused by commissions from another month."""
    month_bounds = (
        F.min("cod_anomes").alias("first_month"),
        F.max("cod_anomes").alias("last_month"),
    )
    return find_duplicate_keys(fact, FACT_KEY, *month_bounds)


@dataclass(frozen=True)
class LoadReport:
    """Data quality metrics collected during a load. Neither causes the load to fail."""

    parameter_rows: int
    repeated_keys: int


class ProfitabilityFact:
    """The persisted fact table, partitioned by date so that each date can be reloaded independently.

    With `single_fallback`, prior weights are deduplicated so that they do not duplicate asset rows.
    """

    def __init__(self, spark: SparkSession, path: str, single_fallback: bool = False):
        self.single_fallback = single_fallback
        self.table = StoredTable(spark, path, partition_by=["dt_processamento"])

    def load(self, sources: Sources, day: date) -> LoadReport:
        """Upsert one reporting date, replacing stored rows with the same date, unit and product."""
        parameters = sources.lookup("rentabilidade_be_param")
        parameter_row_count = parameters.where(col("dt_processamento") == day).count()
        if parameter_row_count != 1:
            log.warning(
                "%s has %d capital ratios; assets count as many times",
                day,
                parameter_row_count,
            )

        delete_insert(
            self.table, build_fact(sources, [day], self.single_fallback), FACT_KEY
        )

        # Commissions are booked at month-end even when their processing date is earlier.
        loaded = self.read().where(col("dt_processamento").isin(day, month_end(day)))
        duplicate_key_count = find_duplicate_fact_keys(loaded).count()
        if duplicate_key_count:
            log.warning(
                "%s has %d repeated combinations of unit and product",
                day,
                duplicate_key_count,
            )
        return LoadReport(parameter_row_count, duplicate_key_count)

    def backfill(
        self, sources: Sources, between: tuple[date, date] | None = None
    ) -> None:
        """Load all month-ends, or those in a date range, in one pass and one commit."""
        dates = month_ends(*between) if between else None
        delete_insert(
            self.table, build_fact(sources, dates, self.single_fallback), FACT_KEY
        )

    def read(self) -> DataFrame:
        return self.table.read()
