"""The three revenue streams: asset margin with allocated capital, liability margin and commissions.

Every step is keyed by reporting date, so multiple dates are processed in one pass. Lookups are
inner-joined without deduplication: a missing key drops the row and a duplicate key causes fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, dayofmonth, isnull, last_day, when

from counthouse.functions.columns import align_to_schema
from counthouse.functions.dates import (
    ReportingDates,
    month_end_after,
    is_reporting_date,
    year_month,
)
from counthouse.functions.money import MONEY, RATE
from counthouse.operators.fallback import fill_nulls_from
from counthouse.operators.union import union_all
from counthouse.plans.organisation import is_real_unit
from counthouse.plans.profitability import staging
from counthouse.sources.catalog import Sources

# Common schema for all three revenue streams.
REVENUE_STREAM_SCHEMA = {
    "c_mes": "int",
    "dt_referencia": "date",
    "num_contribuinte": "string",
    "c_nic": "bigint",
    "c_nuc": "bigint",
    "c_produto": "bigint",
    "num_operacao": "string",
    "c_moeda": "string",
    "vl_saldo_medio": MONEY,
    "vl_margem": MONEY,
    "vl_margem_passiva": MONEY,
    "vl_margem_comissoes": MONEY,
    "vl_capital_afecto": "double",
    "c_mes_rw": "int",
    "vl_rw": RATE,
    "vl_rw_rent": RATE,
    "vl_rwa": MONEY,
    "vl_imparidade": MONEY,
}

# Product classes, and a mapping from lookup to margin product codes for assets where they differ.
ASSET, LIABILITY = 1, 2
MARGIN_PRODUCT_CODE_MAP = {
    staging.TRANCHED_PRODUCT_IN_RISK: staging.TRANCHED_PRODUCT,
    80001804: 1804,
}
CAPITAL_FREE_PRODUCT = 1804

# Guarantees and foreign business require capital even in months with no margin.
BALANCE_BASED_CATEGORIES = ("ESTRANG", "GARANTIAS")

DEFAULT_RISK_WEIGHT = 1
MISSING_WEIGHT_MONTH = 190001
DAYS_PER_YEAR = 360


def _filter_contributing_margins(margins: DataFrame) -> DataFrame:
    """Keep rows with a non-zero margin or a balance that requires capital, excluding placeholder units."""
    requires_capital = col("c_aplicacao").isin(*BALANCE_BASED_CATEGORIES) & (
        col("vl_saldo_medio") != 0
    )
    return margins.where(
        is_real_unit() & ((col("vl_margem") != 0) | requires_capital)
    ).withColumns(
        {
            "c_mes": year_month("dt_referencia"),
            "num_operacao": col("num_operacao").cast("string"),
        }
    )


def _get_products_by_class(sources: Sources, product_class: int) -> DataFrame:
    products = sources.lookup("l_produto")
    return products.where(col("c_grande_rubrica_agr") == product_class).select(
        "c_produto"
    )


def build_weighted_assets(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Map asset margins to their lookup product codes and left-join the risk weights for the same date."""
    product_code = col("c_produto")
    code_overrides = [
        when(product_code == code, margin_code)
        for code, margin_code in MARGIN_PRODUCT_CODE_MAP.items()
    ]
    products = _get_products_by_class(sources, ASSET).withColumn(
        "margin_code", coalesce(*code_overrides, product_code)
    )
    join_keys = ["dt_referencia", "num_operacao", "c_produto", "c_nic", "chave"]
    weights = (
        staging.sequence_weights(
            sources.risk_weights().where(is_reporting_date("dt_processamento", dates))
        )
        .where(staging.has_usable_key())
        .withColumnsRenamed({"dt_processamento": "dt_referencia", "c_mes": "c_mes_rw"})
        .select(*join_keys, "c_mes_rw", *staging.WEIGHT_VALUE_COLUMNS)
    )
    return (
        _filter_contributing_margins(staging.sequence_margins(sources.margins(), dates))
        .withColumnRenamed("c_produto", "margin_code")
        .join(products, "margin_code")
        .join(weights, join_keys, "left")
    )


def with_fallback_weights(assets: DataFrame, prior: DataFrame) -> DataFrame:
    """Fill nulls from `prior` for assets with no risk weight, producing one row per matching prior row."""
    keyed_assets = assets.withColumn(
        "dt_processamento", month_end_after("dt_referencia", -staging.FALLBACK_MONTHS)
    )
    join_keys = ["dt_processamento", "c_produto", "num_operacao"]
    filled = fill_nulls_from(
        keyed_assets, prior.drop("c_mes"), join_keys, when=isnull("vl_rw_rent")
    )
    return filled.drop("dt_processamento")


def with_allocated_capital(assets: DataFrame, parameters: DataFrame) -> DataFrame:
    """Fill remaining null weights with the default and allocate capital, prorated by days in the month.

    `parameters` is inner-joined on date: a missing row drops that date's assets and extra rows duplicate them.
    """
    capital_ratios = parameters.withColumnRenamed("dt_processamento", "dt_referencia")
    annual_capital = (
        col("vl_saldo_medio").cast("double")
        * col("taxa_nvl_cap_proprio")
        * col("vl_rw_rent")
    )
    monthly_capital = (
        annual_capital / DAYS_PER_YEAR * dayofmonth(last_day("dt_referencia"))
    )
    allocated_capital = when(col("c_produto") == CAPITAL_FREE_PRODUCT, 0.0).otherwise(
        monthly_capital
    )
    return (
        assets.fillna(
            {"c_mes_rw": MISSING_WEIGHT_MONTH, "vl_rw_rent": DEFAULT_RISK_WEIGHT}
        )
        .join(capital_ratios, "dt_referencia")
        .withColumn("vl_capital_afecto", allocated_capital)
    )


def build_asset_revenue(
    sources: Sources, dates: ReportingDates, single_fallback: bool = False
) -> DataFrame:
    """Build the asset revenue stream: margins on loans and guarantees, with allocated capital.

    An asset that falls back to several prior weights is booked once for each, unless `single_fallback` is set.
    """
    prior_weights = staging.get_prior_weights(sources.risk_weights(), dates)
    if single_fallback:
        prior_weights = staging.deduplicate_prior_weights(prior_weights)
    assets = with_fallback_weights(build_weighted_assets(sources, dates), prior_weights)
    return align_to_schema(
        with_allocated_capital(assets, sources.lookup("rentabilidade_be_param")),
        REVENUE_STREAM_SCHEMA,
    )


def build_liability_revenue(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Build the liability revenue stream: margins on deposits and funding."""
    margins = _filter_contributing_margins(
        sources.margins().where(is_reporting_date("dt_referencia", dates))
    )
    liabilities = margins.join(_get_products_by_class(sources, LIABILITY), "c_produto")
    return align_to_schema(
        liabilities.withColumnRenamed("vl_margem", "vl_margem_passiva"),
        REVENUE_STREAM_SCHEMA,
    )


def build_fee_revenue(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Build the commission stream for items in the lookup, preserving the month each fee was earned."""
    fees = (
        sources.commissions()
        .where(is_reporting_date("dt_processamento", dates))
        .join(sources.lookup("comissoes_l_itens"), "c_item")
        .withColumn("dt_referencia", last_day("dt_processamento"))
    )
    return align_to_schema(
        fees.withColumnRenamed("vl_comissao", "vl_margem_comissoes"),
        REVENUE_STREAM_SCHEMA,
    )


def union_revenue_streams(
    sources: Sources, dates: ReportingDates, single_fallback: bool = False
) -> DataFrame:
    """Union the three revenue streams, before the client unit lookup."""
    assets = build_asset_revenue(sources, dates, single_fallback)
    return union_all(
        [
            assets,
            build_liability_revenue(sources, dates),
            build_fee_revenue(sources, dates),
        ]
    )


def of_known_units(
    revenue: DataFrame, sources: Sources, with_tax_number: bool = True
) -> DataFrame:
    """Inner-join a revenue stream to the client universe. Duplicate units cause fan-out."""
    client_universe = staging.stage_client_universe(sources.units()).select(
        "c_nuc", "nif"
    )
    matched = revenue.join(client_universe, "c_nuc")
    if with_tax_number:
        matched = matched.withColumn("num_contribuinte", col("nif"))
    return align_to_schema(matched, REVENUE_STREAM_SCHEMA)
