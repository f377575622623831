from datetime import date
from decimal import Decimal

from counthouse import StoredTable
from counthouse.plans.feed.decode import images
from counthouse.plans.quality import queries
from counthouse.plans.quality.raw_records import check_text_lengths
from tests.builders import at, change, collect_sorted_rows, make_source_df
from tests.worked.rows import APRIL, MARCH, MAY, MID_MAY, loans, table

FEED = [
    change(
        1,
        "customers",
        "2025-04-01",
        id=1,
        first_name="",
        last_name=None,
        email="a@bank.test",
    ),
    change(2, "customers", "2025-04-02", "d", id=1),
    change(
        3,
        "accounts",
        "2025-04-03",
        id=1,
        customer_id=1,
        account_type="X",
        balance=0,
        currency="",
    ),
    change(
        4,
        "accounts",
        "2025-04-04",
        id=2,
        customer_id=9,
        account_type="X",
        balance=-0.01,
    ),
    change(
        5,
        "accounts",
        "2025-04-04",
        customer_id=9,
        account_type="X",
        balance="n/a",
        currency=None,
    ),
    change(6, "transactions", "2025-04-06", id=1, account_id=3, txn_type="X", amount=0),
    change(
        7,
        "transactions",
        "2025-04-07",
        id=2,
        account_id=None,
        txn_type="X",
        amount="0.01",
        status="X",
    ),
]
MARGINS = table(
    "dt_referencia vl_margem", (MARCH, None), (APRIL, 1), (MAY, 2), (MAY, 2), (None, 9)
)


def test_required_fields_accept_empty_strings_and_flag_unparseable_numbers(run):
    assert run(queries.dq_required_fields, bank_changes=FEED) == [
        (1, "last_name", "customers", 1),
        (4, "currency", "accounts", 2),
        (5, "balance", "accounts", None),
        (5, "currency", "accounts", None),
        (5, "id", "accounts", None),
        (6, "status", "transactions", 1),
        (7, "account_id", "transactions", 2),
    ]


def test_check_constraints_allow_zero_balance_but_not_zero_amount(run):
    assert run(queries.dq_check_constraints, bank_changes=FEED) == [
        (4, "accounts", "balance_not_negative", 2, Decimal("-0.01")),
        (6, "transactions", "amount_positive", 1, 0),
    ]


def test_foreign_key_check_allows_deleted_parents_and_null_keys(run):
    assert run(queries.dq_foreign_keys, bank_changes=FEED) == [
        ("accounts", 9, 2, 1, at("2025-04-04")),
        ("transactions", 3, 1, 1, at("2025-04-06")),
    ]


def test_defaults_fill_only_missing_values(run):
    assert run(queries.fill_column_defaults, bank_changes=FEED) == [
        (3, "accounts", 1, 0, "", None, 0),
        (4, "accounts", 2, Decimal("-0.01"), "USD", None, 1),
        (5, "accounts", None, 0, "USD", None, 2),
        (6, "transactions", 1, None, None, "COMPLETED", 1),
        (7, "transactions", 2, None, None, "X", 0),
    ]


def test_unique_email_flags_duplicates_across_customers_with_ascii_only_case_folding(
    run,
):
    emails = [
        (1, "a@x.test"),
        (1, "a@x.test"),
        (2, "a@x.test"),
        (2, None),
        (3, "A@x.test"),
        (None, "é@x.test"),
    ]
    emails += [(4, "é@x.test"), (5, "É@x.test"), (6, "b@x.test"), (6, "B@x.test")]
    changes = [
        change(n, "customers", f"2025-04-{n}", id=id_, email=email)
        for n, (id_, email) in enumerate(emails, 10)
    ]
    assert run(queries.dq_unique_email, bank_changes=changes) == [
        ("A@x.test", 3, "case_only", 1, at("2025-04-14"), True),
        ("a@x.test", 1, "duplicate", 2, at("2025-04-10"), True),
        ("a@x.test", 2, "duplicate", 2, at("2025-04-12"), False),
    ]


def test_length_check_counts_code_points_and_ignores_trailing_spaces(spark, tmp_path):
    currencies = ["USD  ", "😀😀😀", None, "USD\t", " USD "]
    changes = [
        change(n, "accounts", "2025-04-01", id=9, currency=currency)
        for n, currency in enumerate(currencies)
    ]
    violations = StoredTable(spark, tmp_path)
    report = collect_sorted_rows(
        check_text_lengths(
            images(make_source_df(spark, "bank_changes", changes)), violations
        )
    )
    assert len(report) == 7 and report[:2] == [
        ("accounts", "account_type", 50, 0, None, 0, None),
        ("accounts", "currency", 3, 4, 4, 2, 3),
    ]
    assert collect_sorted_rows(violations.read(), "msg_id", "record_id", "value") == [
        (3, 9, "USD\t"),
        (4, 9, " USD "),
    ]


def test_unique_key_check_distinguishes_exact_duplicates_from_conflicts(run):
    branches = table(
        "c_nuc dt_processamento c_orgao_resp",
        (1, MAY, 5),
        (1, MAY, None),
        (1, APRIL, 5),
    )
    assert run(
        queries.dq_unique_keys, nuc_histo=branches, a_resumo_nuc_fm=[{}, {}, {"nuc": 1}]
    ) == [
        ("a_resumo_nuc_fm", None, None, 2, 1),
        ("nuc_histo", "1", MAY, 2, 2),
    ]


def test_each_date_requires_exactly_one_capital_ratio(run):
    ratios = table(
        "dt_processamento",
        (APRIL,),
        (MAY,),
        (MAY,),
        (MID_MAY,),
        list_name="rentabilidade_be_param",
    )
    assert run(
        queries.dq_single_parameter,
        operacoes_margens_histo=MARGINS,
        lookup_lists=ratios,
    ) == [
        (MARCH, 0, 1, 0),
        (MAY, 2, 2, 4),
    ]


def test_risk_weight_delivery_requires_exact_date_match(run):
    risk_weights = table(
        "dt_processamento", (APRIL,), (APRIL,), (date(2025, 5, 30),), (None,)
    )
    tables = {
        "operacoes_margens_histo": MARGINS,
        "rentabilidade_be_rwa_histo": risk_weights,
    }
    assert run(queries.dq_weight_deliveries, **tables) == [
        (MARCH, 1, None, None),
        (MAY, 2, date(2025, 5, 30), 1),
    ]


def test_profile_counts_sentinel_date_only_in_date_columns(run):
    rows = [("1900-01-01", None, date(1900, 1, 1))] * 2 + [
        ("", None, MAY),
        ("", None, None),
    ]
    profile = {
        row[1]: row[2:]
        for row in run(queries.loan_column_profile, **loans("dt_abertura", *rows))
    }
    assert len(profile) == 20
    assert profile["num_operacao"] == (4, 0, 0, 2, 2)
    assert profile["dt_abertura"] == (4, 1, 2, 2, 2)
    assert profile["c_nuc"] == (4, 4, 0, 0, 0)
