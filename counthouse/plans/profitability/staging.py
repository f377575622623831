"""Staging transformations that prepare margins and risk weights to be joined."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    replace,
    when,
)

from counthouse.functions.columns import is_distinct_from
from counthouse.functions.dates import ReportingDates, month_end, is_reporting_date
from counthouse.operators.latest import first_per_key
from counthouse.operators.ordered import OrderedGroups

# Codes for the tranched product in the margin source and the risk system, respectively.
TRANCHED_PRODUCT = 6867
TRANCHED_PRODUCT_IN_RISK = 500101

FALLBACK_MONTHS = 2
WEIGHT_VALUE_COLUMNS = ("vl_rw", "vl_rw_rent", "vl_rwa", "vl_imparidade")

# Tranches and weights are matched by amount rank. The other columns are deterministic tie-breakers.
TRANCHE_SORT_COLUMNS = (
    "vl_saldo_fim_periodo",
    "vl_saldo_medio",
    "vl_margem",
    "c_nuc",
    "c_moeda",
    "c_aplicacao",
)
WEIGHT_SORT_COLUMNS = (
    "vl_oper",
    "vl_rw_rent",
    "vl_rw",
    "vl_rwa",
    "vl_imparidade",
    "key_dgr",
    "c_mes",
)


def stage_client_universe(units: DataFrame) -> DataFrame:
    """Select the client unit columns and rename them to match the other sources."""
    return units.selectExpr(
        "nuc AS c_nuc",
        "num_contribuinte AS nif",
        "cod_gestor_nuc AS c_gestor",
        "cod_balcao_resp AS c_orgao",
        "nome_nuc",
    )


def sequence_margins(margins: DataFrame, dates: ReportingDates) -> DataFrame:
    """Filter margins to `dates` and add `chave`: the tranche's row number by descending balance.

    Non-tranched rows get 1 and are not shuffled.
    """
    period_margins = margins.where(is_reporting_date("dt_referencia", dates))
    non_tranched = period_margins.where(
        is_distinct_from("c_produto", lit(TRANCHED_PRODUCT))
    ).withColumn("chave", lit(1))
    tranches = period_margins.where(col("c_produto") == TRANCHED_PRODUCT)
    partition_keys = ["dt_referencia", "num_operacao", "c_nic"]
    return non_tranched.unionByName(
        _with_descending_row_number(tranches, partition_keys, TRANCHE_SORT_COLUMNS)
    )


def get_latest_delivery(
    weights: DataFrame, day: date, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the latest risk-weight snapshot on or before `day`.

    Pass `deliveries` to read the snapshot dates from another copy of the source.
    """
    date_source = weights if deliveries is None else deliveries
    processing_date = col("dt_processamento")
    # Collect the date as a literal so that the filter is pushed down and the scan skips other snapshots.
    latest_date = (
        date_source.where(processing_date <= day).agg(F.max(processing_date)).first()[0]
    )
    return weights.where(processing_date == lit(latest_date))


def sequence_weights(weights: DataFrame) -> DataFrame:
    """Add `chave`, the row number by descending exposure, to risk weights and normalize their codes."""
    partition_keys = ["dt_processamento", "num_operacao", "c_produto", "c_nic"]
    return _with_normalized_codes(
        _with_descending_row_number(weights, partition_keys, WEIGHT_SORT_COLUMNS)
    ).select(
        "dt_processamento",
        "c_mes",
        "num_operacao",
        "c_produto",
        "c_nic",
        "vl_oper",
        *WEIGHT_VALUE_COLUMNS,
        "key_dgr",
        "chave",
    )


def get_prior_weights(weights: DataFrame, dates: ReportingDates) -> DataFrame:
    """Return the distinct valid weights from the month-end two months before each reporting date.

    The holder column is dropped, so an operation and product may have several rows on one date.
    """
    prior_dates = (
        None if dates is None else [month_end(day, -FALLBACK_MONTHS) for day in dates]
    )
    valid_weights = weights.where(
        is_reporting_date("dt_processamento", prior_dates) & has_usable_key()
    ).where("vl_rw IS NOT NULL AND num_operacao IS NOT NULL AND c_produto IS NOT NULL")
    columns = (
        "dt_processamento",
        "c_mes",
        "num_operacao",
        "c_produto",
        "c_mes AS c_mes_rw",
    )
    return (
        _with_normalized_codes(valid_weights)
        .selectExpr(*columns, *WEIGHT_VALUE_COLUMNS)
        .distinct()
    )


def deduplicate_prior_weights(prior_weights: DataFrame) -> DataFrame:
    """Keep the highest prior weight per date, product and operation to prevent fallback join fan-out."""
    sort_order = [
        desc_nulls_last(name) for name in ("vl_rw_rent", *WEIGHT_VALUE_COLUMNS, "c_mes")
    ]
    return first_per_key(
        prior_weights, ["dt_processamento", "c_produto", "num_operacao"], sort_order
    )


def has_usable_key() -> Column:
    """Check that `key_dgr` does not end in a lowercase "f", the risk system's exclusion flag."""
    return ~col("key_dgr").endswith("f")


def _with_descending_row_number(
    df: DataFrame, partition_keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    groups = OrderedGroups.of(
        df, partition_keys, [desc_nulls_first(name) for name in sort_columns]
    )
    return (
        groups.with_row_number("chave")
        .to_frame()
        .withColumn("chave", col("chave").cast("int"))
    )


def _with_normalized_codes(weights: DataFrame) -> DataFrame:
    """Cast product codes to bigint and strip the tranched product's code from its operation numbers.

    The risk system sends product codes as strings and embeds the tranched code in operation numbers.
    Every occurrence of that code is removed, even if it is part of the actual operation number.
    """
    product_code = col("c_produto")
    tranched_code = str(TRANCHED_PRODUCT_IN_RISK)
    stripped_operation = replace("num_operacao", lit(tranched_code))
    return weights.withColumns(
        {
            "num_operacao": when(
                product_code == tranched_code, stripped_operation
            ).otherwise(col("num_operacao")),
            "c_produto": when(
                product_code.rlike(r"\A *[+-]?\d+ *\z"), product_code.try_cast("bigint")
            ),
        }
    )
