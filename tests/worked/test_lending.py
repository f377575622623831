from datetime import date, timedelta

from counthouse.plans.lending import queries
from tests.worked.rows import APRIL, FEBRUARY, MARCH, MAY, MID_MAY, loans, table


def test_roll_rates_use_deduplicated_month_end_records(run):
    history = loans(
        "c_situacao vl_devedor dt_carregamento",
        ("a", APRIL, None, 10, None),
        ("a", MAY, 1, 0, None),
        ("a", MAY, 11, 0, MAY),
        ("b", APRIL, 16, 99, APRIL),
        ("b", APRIL, 2, None, APRIL),
        ("b", MID_MAY, 1, 5, None),
        ("c", APRIL, 16, 7, None),
        ("c", MAY, 15, 7, None),
    )
    assert run(queries.delinquency_roll_rates, **history) == [
        (APRIL, "litigation", "agreement", 1, 7, 1),
        (APRIL, "regular", "delinquent", 1, 10, 0.5),
        (APRIL, "regular", "gone", 1, 0, 0.5),
    ]


def test_missing_month_ends_delinquency_spell(run):
    history = loans(
        "c_situacao vl_devedor",
        *[
            ("a", FEBRUARY, 11, 9),
            ("a", MARCH, 16, 5),
            ("a", MARCH, 16, 5),
            ("a", MAY, 11, None),
        ],
        *[
            ("b", FEBRUARY, 11, 1),
            ("b", MARCH, None, 1),
            ("b", APRIL, 11, 2),
            ("b", MAY, 15, 3),
        ],
    )
    assert run(queries.delinquency_spells, **history) == [
        ("a", FEBRUARY, MARCH, 1, 2, 9, True, "gone"),
        ("a", MAY, MAY, 2, 1, None, False, "open"),
        ("b", FEBRUARY, FEBRUARY, 1, 1, 1, False, "cured"),
        ("b", APRIL, APRIL, 2, 1, 2, False, "agreement"),
    ]


def test_projection_halves_regular_loans_and_treats_states_without_transitions_as_absorbing(
    run,
):
    history = loans(
        "c_situacao",
        ("a", APRIL, 1),
        ("a", MAY, None),
        *[("b", APRIL, 1)] * 2,
        ("b", MAY, 11),
    )
    expected = [
        (None, month, state, round(loan_count, 9))
        for month in range(1, 13)
        for state, loan_count in zip(
            ("agreement", "delinquent", "gone", "litigation", "regular"),
            (0, 2 - 0.5**month, 0, 0, 0.5**month),
            strict=True,
        )
    ]
    assert run(queries.delinquency_projection, **history) == expected


def test_vintage_curves_count_cured_loans_as_ever_bad(run):
    history = loans(
        "dt_abertura c_situacao",
        *[("a", APRIL, APRIL, 11), ("a", MAY, MAY, 1)],
        *[("b", MID_MAY, date(2025, 4, 1), 16)] * 2,
        ("undated", MARCH, None, 11),
    )
    assert run(queries.vintage_curves, **history) == [
        (date(2025, 4, 1), APRIL, 0, 2, 1, 50),
        (date(2025, 4, 1), MAY, 1, 2, 2, 100),
    ]


def test_arrears_bucket_bounds_are_inclusive(run):
    boundary_rows = [
        (str(days), MAY, 1, 10, MAY - timedelta(days))
        for days in (-1, 0, 30, 30, 31, 90, 180, 181)
    ]
    undated_rows = [
        ("placeholder", MAY, 1, 30, date(1900, 1, 1)),
        ("blank", MAY, None, None, None),
    ]
    assert run(
        queries.arrears_aging,
        **loans("c_produto vl_devedor dt_ini_incump", *boundary_rows, *undated_rows),
    ) == [
        (MAY, None, "none", 1, 0, None),
        (MAY, 1, "d0_30", 2, 20, 0.2),
        (MAY, 1, "d31_60", 1, 10, 0.1),
        (MAY, 1, "d61_90", 1, 10, 0.1),
        (MAY, 1, "d91_180", 1, 10, 0.1),
        (MAY, 1, "none", 2, 40, 0.4),
        (MAY, 1, "over_180", 1, 10, 0.1),
    ]


def test_product_change_counts_as_exit_and_entry(run):
    history = loans(
        "c_produto vl_devedor",
        *[("repaid", APRIL, 1, 100), ("repaid", MAY, 1, 70), ("repaid", MAY, 1, 80)],
        *[("drawn", APRIL, 1, None), ("drawn", MID_MAY, 1, 999), ("drawn", MAY, 1, 5)],
        *[("moved", APRIL, 1, 40), ("moved", MAY, None, 35)],
    )
    assert run(queries.loan_book_movement, **history) == [
        (MAY, None, 0, 35, 0, 0, 0, 35),
        (MAY, 1, 140, 0, 5, 30, 40, 75),
    ]


def test_concentration_with_equal_and_unequal_exposures(run):
    equal_rows = [(str(unit_id), APRIL, unit_id, 4) for unit_id in range(25)]
    unequal_rows = [
        ("a", MAY, 1, 50),
        ("b", MAY, 1, 25),
        ("c", MAY, 2, 25),
        ("d", MAY, 3, 0),
        ("e", MAY, None, 9),
    ]
    assert run(
        queries.exposure_concentration,
        **loans("c_nuc vl_devedor", *equal_rows, *unequal_rows),
    ) == [
        (APRIL, 25, 100, 0.04, 0.8, 0.04, 0),
        (MAY, 2, 100, 0.75, 1, 0.625, 0.25),
    ]


def test_returning_to_branch_starts_new_period_but_null_branch_does_not(run):
    rows = [
        (FEBRUARY, 5),
        (MARCH, None),
        (APRIL, 5),
        (APRIL, 6),
        (MID_MAY, 6),
        (MAY, 5),
        (MAY, 5),
    ]
    assert run(
        queries.client_branch_periods,
        nuc_histo=table("dt_processamento c_orgao_resp", *rows, c_nuc=1),
    ) == [
        (1, FEBRUARY, 5, MID_MAY, 2, None),
        (1, MID_MAY, 6, MAY, 1, 5),
        (1, MAY, 5, None, 1, 6),
    ]


def test_impairment_charge_is_change_from_last_known_impairment(run):
    history = loans(
        "vl_devedor", *(("7", day, 1) for day in (MARCH, APRIL, MID_MAY, MAY, MAY))
    )
    margins = table(
        "dt_referencia vl_margem",
        (MARCH, 5),
        (MARCH, 5),
        (APRIL, None),
        (MAY, 1),
        num_operacao=7,
    )
    impairments = [
        (MARCH, 2, "k"),
        (APRIL, 50, "kf"),
        (APRIL, 50, None),
        (MAY, 6, "kF"),
    ]
    risk_weights = table(
        "dt_processamento vl_imparidade key_dgr",
        *impairments,
        num_operacao="7",
        vl_rwa=3,
    )
    tables = history | {
        "operacoes_margens_histo": margins,
        "rentabilidade_be_rwa_histo": risk_weights,
    }
    assert [
        (row[1], *row[6:]) for row in run(queries.loan_risk_return_mart, **tables)
    ] == [
        (MARCH, 10, 3, 2, None, 10),
        (APRIL, None, None, None, None, 10),
        (MAY, 1, 3, 6, 4, 7),
    ]
