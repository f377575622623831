"""Data quality controls that measure dropped, duplicated and estimated amounts in the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from counthouse.functions.columns import align_to_schema
from counthouse.functions.dates import ReportingDates, is_month_end
from counthouse.functions.money import (
    MONEY_TOTAL,
    coalesce_zero,
    safe_divide,
    sum_money,
)
from counthouse.operators.union import union_all
from counthouse.plans.profitability import revenue, staging
from counthouse.sources.catalog import Sources

RECONCILIATION_COLUMNS = (
    "source_margin",
    "fact_margin",
    "source_commission",
    "fact_commission",
)


def compute_weight_coverage(
    sources: Sources, dates: ReportingDates = None
) -> DataFrame:
    """Compute the share of each product's assets that uses a current, prior or default risk weight."""
    assets = revenue.of_known_units(
        revenue.build_weighted_assets(sources, dates), sources
    )
    prior_weights = staging.deduplicate_prior_weights(
        staging.get_prior_weights(sources.risk_weights(), dates)
    )
    weight_source = (
        when(col("is_current"), "current")
        .when(isnotnull("vl_rw_rent"), "prior")
        .otherwise("default")
    )
    product_row_count = F.sum("margin_rows").over(
        Window.partitionBy("dt_referencia", "c_produto")
    )
    return (
        assets.withColumn("is_current", isnotnull("vl_rw_rent"))
        .transform(revenue.with_fallback_weights, prior_weights)
        .groupBy("dt_referencia", "c_produto", weight_source.alias("weight_source"))
        .agg(
            count("*").alias("margin_rows"),
            sum_money("vl_saldo_medio").alias("balance"),
        )
        .withColumn("row_share", safe_divide("margin_rows", product_row_count))
    )


def compute_fallback_inflation(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Compare asset row counts, margin and capital with and without deduplicating fallback weights."""
    assets = revenue.build_weighted_assets(sources, dates)
    prior_weights = staging.get_prior_weights(sources.risk_weights(), dates)
    fallbacks = {
        "single": staging.deduplicate_prior_weights(prior_weights),
        "all": prior_weights,
    }
    streams = union_all(
        revenue.with_fallback_weights(assets, fallback_weights)
        .transform(
            revenue.with_allocated_capital, sources.lookup("rentabilidade_be_param")
        )
        .transform(revenue.of_known_units, sources)
        .withColumn("fallback", lit(strategy))
        for strategy, fallback_weights in fallbacks.items()
    )

    def build_aggregates(strategy: str) -> list[Column]:
        matches_strategy = col("fallback") == strategy
        return [
            count_if(matches_strategy).alias(f"rows_{strategy}"),
            sum_money("vl_margem", where=matches_strategy).alias(f"margin_{strategy}"),
            coalesce_zero(
                F.sum(when(matches_strategy, col("vl_capital_afecto")))
            ).alias(f"cpa_{strategy}"),
        ]

    return streams.groupBy("c_nuc", "c_produto").agg(
        *build_aggregates("single"), *build_aggregates("all")
    )


def reconcile_with_sources(fact: DataFrame, sources: Sources) -> DataFrame:
    """Find month-ends and client units whose margin or commission differs between fact and sources."""
    inputs = (
        sources.margins().selectExpr(
            "dt_referencia AS dt_processamento",
            "c_nuc AS nuc",
            "vl_margem AS source_margin",
        ),
        sources.commissions().selectExpr(
            "dt_processamento", "c_nuc AS nuc", "vl_comissao AS source_commission"
        ),
        fact.selectExpr(
            "dt_processamento",
            "nuc",
            "mrg_fin_act + mrg_fin_pass AS fact_margin",
            "mrg_comissao AS fact_commission",
        ),
    )
    schema = {
        "dt_processamento": "date",
        "nuc": "bigint",
        **dict.fromkeys(RECONCILIATION_COLUMNS, MONEY_TOTAL),
    }
    difference = expr(
        "fact_margin + fact_commission - source_margin - source_commission"
    )
    return (
        union_all(align_to_schema(df, schema) for df in inputs)
        .where(is_month_end("dt_processamento"))
        .groupBy("dt_processamento", "nuc")
        .agg(*(sum_money(name).alias(name) for name in RECONCILIATION_COLUMNS))
        .where("source_margin <> fact_margin OR source_commission <> fact_commission")
        .withColumn("difference", difference.cast(MONEY_TOTAL))
    )
