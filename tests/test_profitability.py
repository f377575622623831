from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from counthouse import Sources
from counthouse.plans.profitability.fact import LoadReport, ProfitabilityFact
from counthouse.plans.profitability.revenue import (
    build_asset_revenue,
    build_weighted_assets,
)
from counthouse.plans.profitability.staging import get_latest_delivery
from counthouse.sql_definitions import get_sql_definition
from tests.builders import collect_sorted_rows, write_bank
from tests.comparison import assert_matches_sql
from tests.failures import stopped_before_publishing

MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)


def margin(operation_id: int, product_code: int, reference_date: date = MAY) -> dict:
    defaults = {"c_nic": 1, "c_nuc": 1, "vl_saldo_medio": 3600, "vl_margem": 5}
    return {
        "num_operacao": operation_id,
        "c_produto": product_code,
        "dt_referencia": reference_date,
        **defaults,
    }


def weight(
    operation_id: str, product_code: str, processing_date: date, risk_weight: float
) -> dict:
    fields = {
        "vl_rw": risk_weight,
        "vl_rw_rent": risk_weight,
        "c_mes": processing_date.year * 100 + processing_date.month,
        "key_dgr": "k",
    }
    return {
        "num_operacao": operation_id,
        "c_produto": product_code,
        "dt_processamento": processing_date,
        "c_nic": 1,
        **fields,
    }


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    products = [
        {"list_name": "l_produto", "c_produto": code, "c_grande_rubrica_agr": 1}
        for code in (10, 1804, 80001804, 500101)
    ]
    capital_ratio = {
        "list_name": "rentabilidade_be_param",
        "dt_processamento": MAY,
        "taxa_nvl_cap_proprio": 0.1,
    }
    fee = {
        "c_nuc": 1,
        "dt_processamento": APRIL,
        "c_produto": 10,
        "c_item": 1,
        "vl_comissao": 2,
    }
    fees = [fee | {"c_mes": month} for month in (202503, 202504)]
    margins = [
        margin(1, 10),
        margin(2, 10),
        margin(3, 1804),
        margin(4, 6867),
        margin(1, 10, APRIL),
    ]
    data_dir = write_bank(
        tmp_path / "bank",
        operacoes_margens_histo=margins,
        rentabilidade_be_rwa_histo=[
            weight("1", "10", MAY, 0.5),
            weight("2", "10", date(2025, 5, 24), 9),
            weight("2", "10", MARCH, 2),
            weight("5001014", "500101", MAY, 3),
        ],
        comissoes_consolidada_histo=fees,
        a_resumo_nuc_fm=[{"nuc": 1}],
        lookup_lists=[
            *products,
            capital_ratio,
            {"list_name": "comissoes_l_itens", "c_item": 1},
        ],
    )
    return Sources(spark, data_dir)


def test_allocated_capital_uses_current_prior_and_default_weights(sources):
    revenue_df = build_asset_revenue(sources, [MAY])
    assert collect_sorted_rows(
        revenue_df, "num_operacao", "c_produto", "c_mes_rw", "vl_capital_afecto"
    ) == [
        ("1", 10, 202505, 15.5),
        ("2", 10, 202503, 62.0),
        ("3", 1804, 190001, 0.0),
        ("3", 80001804, 190001, 31.0),
        ("4", 500101, 202505, 93.0),
    ]


def test_latest_delivery_handles_earlier_missing_and_replica_delivery_dates(sources):
    weights_df = sources.risk_weights()
    assert collect_sorted_rows(
        get_latest_delivery(weights_df, date(2025, 5, 30)), "vl_rw"
    ) == [(9,)]
    assert get_latest_delivery(weights_df, date(2025, 1, 1)).isEmpty()
    stale_replica_df = weights_df.where(col("dt_processamento") <= APRIL)
    assert collect_sorted_rows(
        get_latest_delivery(weights_df, MAY, deliveries=stale_replica_df), "vl_rw"
    ) == [(2,)]


def test_load_reports_missing_capital_ratio_and_duplicate_keys_without_failing(
    spark, tmp_path, sources, caplog
):
    fact = ProfitabilityFact(spark, tmp_path / "fact")
    assert fact.load(sources, APRIL) == LoadReport(parameter_rows=0, repeated_keys=1)
    assert "0 capital ratios" in caplog.text
    loaded_rows = collect_sorted_rows(
        fact.read(), "cod_anomes", "mrg_fin_act", "mrg_comissao"
    )
    assert loaded_rows == [(202503, 0, 2), (202504, 0, 2)]


def test_overlapping_backfills_with_failure_and_reload_match_full_backfill(
    spark, tmp_path, awkward_bank
):
    sources = Sources(spark, awkward_bank)
    fact = ProfitabilityFact(spark, tmp_path)
    fact.backfill(sources, between=(date(2024, 1, 1), APRIL))
    assert fact.read().agg(F.max("dt_processamento")).first()[0] == APRIL
    with stopped_before_publishing(fact.table):
        fact.backfill(sources)
    fact.backfill(sources, between=(MARCH, date(2025, 12, 31)))
    fact.load(sources, MAY)
    assert_matches_sql(
        fact.read(), get_sql_definition("profitability_backfill"), awkward_bank
    )


def test_single_fallback_produces_one_row_per_asset_and_capital_ratio(
    spark, awkward_bank
):
    sources = Sources(spark, awkward_bank)
    ratio_count = (
        sources.lookup("rentabilidade_be_param")
        .where(col("dt_processamento") == MAY)
        .count()
    )
    expected_count = build_weighted_assets(sources, [MAY]).count() * ratio_count
    assert (
        build_asset_revenue(sources, [MAY], single_fallback=True).count()
        == expected_count
    )
    assert build_asset_revenue(sources, [MAY]).count() > expected_count
