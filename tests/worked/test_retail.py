from datetime import date

from counthouse.plans.retail import queries
from tests.builders import at
from tests.worked.rows import table

TRANSACTION_COLUMNS = (
    "id account_id txn_type amount related_account_id status created_at"
)
PEOPLE = table(
    "id first_name last_name email",
    (1, "Ana", "Reis", "ana@one.test"),
    (2, " ANA ", "reis", "Ana+bank@two.test"),
    (3, "ana", "Rei", "other@one.test"),
    (4, "Ana", "Ries", "@one.test"),
    (5, "", "Ries", "+tag@two.test"),
    (6, "", "Ries", " OTHER"),
)


def test_statement_lists_both_transfer_legs_in_deterministic_order(run):
    transactions = table(
        TRANSACTION_COLUMNS,
        (2, 1, "TRANSFER", 30, 1, "COMPLETED", "2025-04-01"),
        (1, 1, "DEPOSIT", 100, None, "COMPLETED", "2025-04-01"),
        (3, 1, "TRANSFER", 5, None, "COMPLETED", "2025-04-03"),
        (4, 1, "TRANSFER", 20, 99, "COMPLETED", "2025-04-02"),
        (5, 1, "WITHDRAWAL", 7, None, "COMPLETED", None),
        (6, 1, "deposit", 7, None, "COMPLETED", "2025-04-01"),
        (7, 1, "DEPOSIT", 7, None, "PENDING", "2025-04-01"),
    )
    assert run(queries.account_statement, bank_transactions=transactions) == [
        (1, "credit", 1, at("2025-04-01"), 100, 1, 100),
        (2, "credit", 1, at("2025-04-01"), 30, 3, 100),
        (2, "debit", 1, at("2025-04-01"), -30, 2, 70),
        (3, "debit", 1, at("2025-04-03"), -5, 5, 75),
        (4, "credit", 99, at("2025-04-02"), 20, 1, 20),
        (4, "debit", 1, at("2025-04-02"), -20, 4, 80),
    ]


def test_flags_duplicate_submission_within_one_minute_of_previous(run):
    timestamps = (
        "2025-04-01 10:00",
        "2025-04-01 10:00",
        "2025-04-01 10:01",
        "2025-04-01 10:02:00.000001",
        None,
    )
    common_fields = {
        "account_id": 1,
        "txn_type": "DEPOSIT",
        "amount": 5,
        "status": "COMPLETED",
    }
    transactions = table("id created_at", *enumerate(timestamps, 1), **common_fields)
    assert run(queries.double_submissions, bank_transactions=transactions) == [
        (2, 1, "DEPOSIT", 5, None, at(timestamps[1]), 1, at(timestamps[0])),
        (3, 1, "DEPOSIT", 5, None, at(timestamps[2]), 2, at(timestamps[1])),
    ]


def test_overview_counts_completed_transactions_and_flags_thirty_days_of_inactivity(
    run,
):
    accounts = table(
        "id customer_id balance currency",
        (1, 1, 10, "USD"),
        (2, 1, 99, "EUR"),
        (3, 2, 0, "USD"),
        (4, 9, 5, "USD"),
    )
    transactions = table(
        TRANSACTION_COLUMNS,
        (1, 1, "TRANSFER", 3, 7, "COMPLETED", "2025-05-25"),
        (2, 2, "TRANSFER", 4, 7, "COMPLETED", "2025-05-25"),
        (3, 2, "DEPOSIT", 50, 8, "COMPLETED", None),
        (4, 1, "FEE", 1, None, "COMPLETED", "2025-04-01"),
        (5, 3, "WITHDRAWAL", 6, None, "COMPLETED", "2025-05-24 23:59:59.999999"),
        (6, 3, "DEPOSIT", 9, None, "FAILED", "2025-06-20"),
    )
    customers = table("id", (1,), (2,), (3,))
    tables = {
        "bank_customers": customers,
        "bank_accounts": accounts,
        "bank_transactions": transactions,
    }
    assert run(queries.customer_overview, **tables) == [
        (1, 2, 10, 4, 50, 0, 7, 1, at("2025-05-25"), False),
        (2, 1, 0, 1, 0, 6, 0, 0, at("2025-05-24 23:59:59.999999"), True),
        (3, 0, 0, 0, 0, 0, 0, 0, None, True),
    ]


def test_cohort_activity_counts_distinct_customers_per_week_starting_monday(run):
    customers = table(
        "id created_at",
        (1, "2024-01-01"),
        (2, "2024-01-31 23:59"),
        (3, "2024-02-01"),
        (4, None),
    )
    accounts = table("id customer_id", (1, 1), (2, 1), (3, 2), (4, 4))
    activity_rows = [
        (1, "2025-04-06 23:59"),
        (2, "2025-04-06 23:59"),
        (1, "2025-04-07"),
        (3, "2025-04-13"),
    ]
    transactions = table(
        "account_id created_at",
        *activity_rows,
        (3, None),
        (4, "2025-04-07"),
        status="COMPLETED"
    )
    tables = {
        "bank_customers": customers,
        "bank_accounts": accounts,
        "bank_transactions": transactions,
    }
    assert run(queries.customer_cohort_activity, **tables) == [
        (date(2024, 1, 1), date(2025, 3, 31), 2, 1, 0.5),
        (date(2024, 1, 1), date(2025, 4, 7), 2, 2, 1),
    ]


def test_duplicate_customers_match_on_email_local_part_or_name_within_one_edit(run):
    assert run(queries.duplicate_customers, bank_customers=PEOPLE) == [
        (1, 2, True, True),
        (1, 3, False, True),
        (2, 3, False, True),
        (3, 6, True, False),
    ]


def test_duplicate_groups_combine_email_and_name_matches(run):
    assert run(queries.duplicate_customer_groups, bank_customers=PEOPLE) == [
        (n, 1, 4) for n in (1, 2, 3, 6)
    ]
