"""Profitability tests. At a capital ratio of 0.1, a May balance of 3,600 requires capital of 31 * risk weight."""

from counthouse.plans.profitability import queries
from tests.worked.rows import APRIL, MARCH, MAY, MID_MAY, table

BANK_TABLES = {
    "operacoes_margens_histo": table(
        "num_operacao c_nuc vl_margem",
        *[(1, 1, 31), (2, 2, 31), (3, 3, 62), (4, 4, -31), (5, None, 7)],
        dt_referencia=MAY,
        c_produto=10,
        c_nic=1,
        vl_saldo_medio=3600,
    ),
    # Operation 1 has a current risk weight. Operation 2 has two prior weights, so it is counted twice.
    "rentabilidade_be_rwa_histo": table(
        "num_operacao dt_processamento vl_rw_rent",
        *[("1", MAY, 0.5), ("2", MARCH, 1), ("2", MARCH, 3), ("4", MAY, 0)],
        c_produto="10",
        c_nic=1,
        vl_rw=1,
        key_dgr="k",
    ),
    "comissoes_consolidada_histo": table(
        "c_nuc dt_processamento vl_comissao", (1, MAY, 0.5), (3, MAY, None)
    ),
    "a_resumo_nuc_fm": table("nuc cod_balcao_resp", (1, 5), (2, 5), (3, 5), (4, None)),
    "lookup_lists": [
        {"list_name": "l_produto", "c_produto": 10, "c_grande_rubrica_agr": 1},
        {
            "list_name": "rentabilidade_be_param",
            "dt_processamento": MAY,
            "taxa_nvl_cap_proprio": 0.1,
        },
        *table(
            "c_orgao_resp c_rede c_regiao c_area",
            (5, 1, None, 3),
            (5, 1, 2, 4),
            list_name="l_orgao",
        ),
    ],
}


def test_each_hierarchy_level_sums_to_bank_total(run):
    mapped = (3, 155, 170.5, round(155 / 170.5, 9))
    unmapped = (None, None, None, None, 1, -31, 0, None)
    assert run(queries.profitability_by_hierarchy, **BANK_TABLES) == [
        (MAY, 0, None, None, None, None, 4, 124, 170.5, round(124 / 170.5, 9)),
        *[(MAY, 1, *unmapped), (MAY, 1, 1, None, None, None, *mapped)],
        *[(MAY, 2, *unmapped), (MAY, 2, 1, 2, None, None, *mapped)],
        *[(MAY, 3, *unmapped), (MAY, 3, 1, 2, 4, None, *mapped)],
        *[(MAY, 4, *unmapped), (MAY, 4, 1, 2, 4, 5, *mapped)],
    ]


def test_ranking_breaks_ties_by_client_unit_and_includes_losses_in_cumulative_share(
    run,
):
    assert run(queries.client_profitability_ranking, **BANK_TABLES) == [
        (1, 31, 15.5, 1, 3, 6, 1.25),
        (2, 62, 124, 1, 1, 1, 0.5),
        (3, 62, 31, 1, 2, 3, 1),
        (4, -31, 0, 1, 4, 8, 1),
    ]


def test_rwa_coverage_counts_each_row_once_and_treats_zero_weight_as_current(run):
    assert run(queries.rwa_coverage, **BANK_TABLES) == [
        (MAY, 10, "current", 2, 7200, 0.5),
        (MAY, 10, "default", 1, 3600, 0.25),
        (MAY, 10, "prior", 1, 3600, 0.25),
    ]


def test_single_fallback_uses_max_prior_risk_weight(run):
    assert run(queries.active_margin_single_fallback, **BANK_TABLES) == [
        (1, 10, 1, 31, 15.5, 1, 31, 15.5),
        (2, 10, 1, 31, 93, 2, 62, 124),
        (3, 10, 1, 62, 31, 1, 62, 31),
        (4, 10, 1, -31, 0, 1, -31, 0),
    ]


def test_reconciliation_reports_dropped_and_double_counted_amounts(run):
    assert run(queries.margin_reconciliation, **BANK_TABLES) == [
        (MAY, None, 7, 0, 0, 0, -7),
        (MAY, 1, 31, 31, 0.5, 0, -0.5),
        (MAY, 2, 31, 62, 0, 0, 31),
    ]


def test_margin_bridge_has_no_volume_effect_without_prior_balance(run):
    margins = table(
        "num_operacao dt_referencia vl_saldo_medio vl_margem",
        *[(1, APRIL, 100, 10), (1, MAY, 75, 9), (1, MAY, 75, 9)],
        *[(2, APRIL, None, 1), (2, MAY, 50, 3)],
        *[(3, APRIL, 9, 4), (3, MID_MAY, 9, 4), (4, MAY, 9, 6), (None, MAY, 9, 99)],
        c_produto=10,
    )
    assert run(queries.margin_volume_rate_bridge, operacoes_margens_histo=margins) == [
        (MAY, 10, 15, 6, 4, 5, 5, 27)
    ]
