"""Management reports on the profitability fact table and its source margins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    when,
)

from counthouse.functions.dates import is_month_end
from counthouse.functions.money import coalesce_zero, safe_divide, sum_money
from counthouse.operators.latest import first_per_key
from counthouse.operators.ordered import OrderedGroups
from counthouse.operators.periods import get_dates_after_first, month_on_month
from counthouse.operators.rollup import roll_up
from counthouse.operators.skew import join_lookup
from counthouse.plans.organisation import HIERARCHY_LEVELS, PATH_COLUMNS
from counthouse.sources.catalog import Sources


def _with_revenue(fact: DataFrame) -> DataFrame:
    return fact.withColumn("revenue", expr("mrg_fin_act + mrg_fin_pass + mrg_comissao"))


def _total_aggregates() -> list[Column]:
    return [sum_money("revenue").alias("revenue"), F.sum("cpa").alias("cpa")]


def rollup_by_hierarchy(fact: DataFrame, sources: Sources) -> DataFrame:
    """Roll up revenue, capital and return on capital per date, from branch to bank total (level 0).

    Lookups are deduplicated to the smallest branch code per unit and the smallest path per branch,
    so every level sums to the fact table total. Unmatched codes stay null and form their own group.
    """
    unit_branches = (
        sources.units()
        .groupBy("nuc")
        .agg(F.min("cod_balcao_resp").alias("c_orgao_resp"))
    )
    branch_paths = first_per_key(
        sources.lookup("l_orgao").select(*PATH_COLUMNS),
        ["c_orgao_resp"],
        list(map(asc_nulls_last, PATH_COLUMNS)),
    )
    branch_totals = (
        _with_revenue(fact)
        .groupBy("dt_processamento", "nuc")
        .agg(*_total_aggregates())
        .join(unit_branches, "nuc", "left")
        .groupBy("dt_processamento", "c_orgao_resp")
        .agg(count("*").alias("unit_count"), *_total_aggregates())
    )
    return roll_up(
        join_lookup(branch_totals, branch_paths, "c_orgao_resp", "left"),
        by=["dt_processamento"],
        levels=HIERARCHY_LEVELS,
        measures=[F.sum("unit_count").alias("unit_count"), *_total_aggregates()],
        level_column="c_nivel",
        grand_total=True,
    ).select(
        "dt_processamento",
        "c_nivel",
        *PATH_COLUMNS,
        "unit_count",
        "revenue",
        "cpa",
        when(col("cpa") > 0, safe_divide("revenue", "cpa")).alias("return_on_capital"),
    )


def rank_clients(fact: DataFrame) -> DataFrame:
    """Rank client units by descending revenue, with their decile and cumulative revenue share."""
    client_totals = (
        _with_revenue(fact)
        .groupBy("nuc")
        .agg(*_total_aggregates(), count_distinct("cod_produto").alias("product_count"))
    )
    ordered_clients = OrderedGroups.of_few(
        client_totals, keys=[], order=[desc("revenue"), "nuc"]
    )
    grand_totals = ordered_clients.to_frame().agg(
        struct(count("*").alias("units"), F.sum("revenue").alias("revenue"))
    )
    return (
        ordered_clients.with_running_sums(
            {"revenue_rank": lit(1), "revenue_so_far": "revenue"}
        )
        .to_frame()
        .withColumn("overall", grand_totals.scalar())
        .select(
            *client_totals.columns,
            "revenue_rank",
            expr("1 + 10 * (revenue_rank - 1) DIV overall.units")
            .cast("int")
            .alias("decile"),
            safe_divide("revenue_so_far", "overall.revenue").alias("cumulative_share"),
        )
    )


def build_volume_rate_bridge(margins: DataFrame) -> DataFrame:
    """Decompose each product's month-on-month margin change.

    Operations present in only one of the two months are new or lost business. For the others, the
    volume effect is the balance change at the previous month's rate, and the residual is the rate effect.
    """
    monthly_margins = margins.where(is_month_end("dt_referencia")).dropna(
        subset=["num_operacao", "c_produto"]
    )
    operations = month_on_month(
        monthly_margins,
        "dt_referencia",
        ["c_produto", "num_operacao"],
        ["vl_margem", "vl_saldo_medio"],
    )
    previous_margin = col("before.vl_margem")
    current_margin = col("after.vl_margem")
    balance_growth = safe_divide(
        expr("after.vl_saldo_medio - before.vl_saldo_medio"), "before.vl_saldo_medio"
    )
    volume_effect = coalesce_zero(F.sum(previous_margin * balance_growth))
    bridge = operations.groupBy("dt_referencia", "c_produto").agg(
        sum_money(previous_margin).alias("margin_before"),
        sum_money(current_margin, where=previous_margin.isNull()).alias("new_business"),
        sum_money(previous_margin, where=current_margin.isNull()).alias(
            "lost_business"
        ),
        volume_effect.alias("volume_effect"),
        (sum_money(current_margin - previous_margin) - volume_effect).alias(
            "rate_effect"
        ),
        sum_money(current_margin).alias("margin_after"),
    )
    return bridge.join(
        get_dates_after_first(monthly_margins, "dt_referencia"),
        "dt_referencia",
        "left_semi",
    )
