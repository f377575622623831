"""Approximate distinct counts of accounts and borrowers, using HyperLogLog sketches.

Exact distinct counts are not additive across days or branches. Sketches are mergeable, so the rows
are scanned once and longer periods and higher levels are computed from the sketches alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from counthouse.operators.rollup import roll_up
from counthouse.operators.sketches import aggregate_partial_sketches
from counthouse.operators.upsert import delete_insert
from counthouse.plans.organisation import HIERARCHY_LEVELS, PATH_COLUMNS
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
ACTIVITY_PERIODS = (1, 7, 30)


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


class ActivitySketches:
    """A table of daily HyperLogLog sketches of active accounts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def load(self, transactions: DataFrame) -> None:
        """Build sketches from complete days of transactions, overwriting existing rows for those days."""
        daily_sketches = aggregate_partial_sketches(
            transactions.where(isnotnull("created_at")).withColumn(
                "day", to_date("created_at")
            ),
            ["day"],
            count("*").alias("count"),
            hll_sketch_agg("account_id", HLL_LG_CONFIG_K).alias("sketch"),
        ).agg(
            F.sum("count").alias("transaction_count"),
            hll_union_agg("sketch").alias("accounts"),
        )
        delete_insert(self.table, daily_sketches, ["day"])

    def active_accounts(self) -> DataFrame:
        """Estimate active accounts over the trailing 1, 7 and 30 days ending on each stored day."""
        age = col("age")
        return (
            self.table.read()
            .withColumn(
                "age", explode(sequence(lit(0), lit(max(ACTIVITY_PERIODS) - 1)))
            )
            .groupBy(date_add("day", age).alias("activity_date"))
            .agg(
                F.max(when(age == 0, col("transaction_count"))).alias(
                    "transaction_count"
                ),
                *(
                    _estimate_distinct_count(when(age < days, col("accounts"))).alias(
                        f"active_{days}d"
                    )
                    for days in ACTIVITY_PERIODS
                ),
            )
            .where(isnotnull("transaction_count"))
        )


def estimate_borrowers_by_level(sources: Sources) -> DataFrame:
    """Estimate distinct borrowers per quarter for every branch, area, region and network."""
    branch_sketches = (
        sources.loans()
        .where(isnotnull("c_nic"))
        .join(sources.unit_branches(), ["c_nuc", "dt_processamento"])
        .groupBy(
            trunc("dt_processamento", "quarter").alias("quarter_start"), "c_orgao_resp"
        )
        .agg(hll_sketch_agg("c_nic", HLL_LG_CONFIG_K).alias("persons"))
        .join(sources.lookup("l_orgao"), "c_orgao_resp")
    )
    borrower_count = _estimate_distinct_count(col("persons")).alias("borrowers")
    rollup_df = roll_up(
        branch_sketches,
        ["quarter_start"],
        HIERARCHY_LEVELS,
        [borrower_count],
        level_column="c_nivel",
    )
    return rollup_df.select("quarter_start", "c_nivel", *PATH_COLUMNS, "borrowers")
