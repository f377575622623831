from datetime import date

from counthouse.plans.feed import queries
from tests.builders import at, change, make_message
from tests.worked.rows import table


def again(message: dict, msg_id: int, arrival_time: str) -> dict:
    return message | {"msg_id": msg_id, "msg_ts": at(arrival_time)}


def test_version_history_follows_lsn_order_across_delete_and_reinsert(run):
    changes = [
        change(5, "accounts", "2025-04-05", id=1, balance=None),
        change(1, "accounts", "2025-04-01", id=1, balance=10),
        change(2, "accounts", "2025-04-02", id=1, balance=10.001),
        change(3, "accounts", "2025-04-03", id=1),
        again(change(3, "accounts", "2025-04-03", id=1, balance=99), 30, "2025-04-01"),
        change(4, "accounts", "2025-04-04", "d", id=1),
    ]
    assert run(queries.account_version_history, bank_changes=changes) == [
        (1, 1, None, None, 10, None, at("2025-04-01"), at("2025-04-03"), "update"),
        (1, 3, None, None, None, None, at("2025-04-03"), at("2025-04-04"), "delete"),
        (1, 5, None, None, None, None, at("2025-04-05"), None, None),
    ]


def test_audit_detects_case_and_null_changes_and_ignores_deletes(run):
    changes = [
        change(
            1,
            "customers",
            "2025-04-01",
            id=1,
            first_name="Ana",
            last_name="Reis",
            email="a@bank.test",
        ),
        change(2, "customers", "2025-04-02", "d", id=1),
        latest_change := change(
            3, "customers", "2025-04-03", id=1, first_name="ana", last_name="Reis"
        ),
        again(latest_change, 30, "2025-04-04"),
    ]
    assert run(queries.customer_change_audit, bank_changes=changes) == [
        (1, 3, "email", at("2025-04-03"), "a@bank.test", None),
        (1, 3, "first_name", at("2025-04-03"), "Ana", "ana"),
    ]


def test_deposit_book_forward_fills_balances_on_days_without_changes(run):
    changes = [
        first_change := change(
            1, "accounts", "2025-06-27 23:59:59.999", id=1, balance=10, currency="USD"
        ),
        again(first_change, 10, "2025-06-30"),
        change(2, "accounts", "2025-06-29", id=2, currency="USD"),
        change(3, "accounts", "2025-06-30", id=1, balance=7),
        change(4, "accounts", "2025-06-30", "d", id=2),
        change(5, "accounts", "2025-07-01", "d", id=1),
    ]
    assert run(queries.daily_deposit_book, bank_changes=changes) == [
        (date(2025, 6, 27), None, "USD", 1, 10),
        (date(2025, 6, 28), None, "USD", 1, 10),
        (date(2025, 6, 29), None, "USD", 2, 10),
        (date(2025, 6, 30), None, None, 1, 7),
    ]


def test_schema_drift_distinguishes_fields_by_case_and_json_type(run):
    first_ts = at("2025-04-01")
    second_ts = at("2025-04-02")
    changes = [
        change(1, "accounts", "2025-04-01", id=1, balance="1", Balance=None),
        change(
            2, "accounts", "2025-04-02", id=1.5, balance=[1], Balance=True, extra={}
        ),
    ]
    assert [row[1:] for row in run(queries.cdc_schema_drift, bank_changes=changes)] == [
        ("Balance", "boolean", 1, second_ts, second_ts, False),
        ("Balance", "null", 1, first_ts, first_ts, False),
        ("balance", "array", 1, second_ts, second_ts, True),
        ("balance", "string", 1, first_ts, first_ts, True),
        ("extra", "object", 1, second_ts, second_ts, False),
        ("id", "number", 2, first_ts, second_ts, True),
    ]


def test_message_is_late_after_one_minute_and_can_be_both_duplicate_and_out_of_order(
    run,
):
    first_change, second_change = (
        change(lsn, "accounts", "2025-04-01", id=1) for lsn in (1, 2)
    )
    changes = [
        again(second_change, 1, "2025-04-01 00:01:00.000999"),
        again(first_change, 2, "2025-04-01 00:01:00.000999"),
        again(first_change, 3, "2025-04-01 00:01:00.001"),
        make_message(
            4,
            "accounts",
            '{"op": "d", "before": {"id": 1}, "source": {"lsn": 3}}',
            "2025-04-02",
        ),
    ]
    assert run(queries.cdc_delivery_health, bank_changes=changes) == [
        ("accounts", date(2025, 4, 1), 3, 0, 1, 2, 1, 60_001),
        ("accounts", date(2025, 4, 2), 1, 1, 0, 0, 0, None),
    ]
