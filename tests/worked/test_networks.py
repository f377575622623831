from datetime import date

import pytest

from counthouse.plans.networks import queries
from tests.builders import at
from tests.worked.rows import APRIL, MAY, loans, table


def transfers(*rows: tuple) -> list[dict]:
    columns = "account_id related_account_id amount created_at"
    return table(columns, *rows, txn_type="TRANSFER", status="COMPLETED")


def test_connected_components_treat_settled_transfers_as_undirected_edges(run):
    valid_transfers = transfers(
        (3, 2, 5, None), (3, 2, 5, None), (1, 2, 1, "2025-04-01"), (8, 7, 4, None)
    )
    excluded_transfers = transfers((3, 7, 0, None), (9, 9, 1, None), (9, None, 1, None))
    assert run(
        queries.transfer_components,
        bank_transactions=valid_transfers + excluded_transfers,
    ) == [
        (1, 1, 3, 11),
        (2, 1, 3, 11),
        (3, 1, 3, 11),
        (7, 7, 2, 4),
        (8, 7, 2, 4),
    ]


def test_pagerank_weights_by_amount_and_redistributes_dangling_node_scores_evenly(run):
    # At convergence, account 1's score is a = 0.05 + 0.85 * (1 - a) / 3 = 20/77. The two payees split the rest equally.
    transactions = transfers(
        (1, 2, 4, None), (1, 3, 1, None), (1, 3, 3, "2025-04-01"), (2, None, 9, None)
    )
    accounts, scores, payer_counts = zip(
        *run(queries.transfer_influence, bank_transactions=transactions), strict=True
    )
    assert (accounts, payer_counts) == ((1, 2, 3), (0, 1, 1))
    assert scores == pytest.approx((20 / 77, 57 / 154, 57 / 154))


def test_funds_trace_follows_strictly_later_transfers_up_to_six_hops(run):
    deposits = [(1, "2025-04-01"), (1, "2025-04-20"), (50, None)]
    seed_deposits = table(
        "account_id created_at", *deposits, txn_type="DEPOSIT", status="REVERSED"
    )
    transfer_chain = transfers(
        *((n, n + 1, 1, f"2025-04-0{n + 1}") for n in range(1, 8))
    )
    other_transfers = transfers(
        (1, 3, 1, "2025-04-30"), (1, 20, 1, "2025-04-01"), (1, 21, 1, None)
    )
    assert run(
        queries.funds_trace,
        bank_transactions=seed_deposits + transfer_chain + other_transfers,
    ) == [
        (account_id, at(f"2025-04-0{account_id}"), hops)
        for account_id, hops in enumerate([0, 1, 1, 3, 4, 5, 6], 1)
    ]


def test_refinance_chains_resolve_root_loan_or_flag_cycle(run):
    origination_date = date(2020, 1, 1)
    history = loans(
        "num_operacao_ant dt_abertura",
        ("10", MAY, None, date(2021, 1, 1)),
        ("10", None, None, origination_date),
        ("a", APRIL, "9", None),
        ("a", MAY, "10", None),
        ("b", MAY, "a", None),
        ("b", MAY, "a", None),
        ("c", MAY, "unknown", origination_date),
        ("d", MAY, "d", origination_date),
        ("e", MAY, "d", origination_date),
        (None, MAY, "10", origination_date),
    )
    assert run(queries.refinance_chains, **history) == [
        ("10", "10", 0, origination_date, False),
        ("a", "10", 1, origination_date, False),
        ("b", "10", 2, origination_date, False),
        ("c", "unknown", 1, None, False),
        ("d", None, None, None, True),
        ("e", None, None, None, True),
    ]


def test_joint_loan_connects_client_units_and_is_counted_once(run):
    history = loans(
        "c_nuc c_nic vl_devedor",
        ("joint", MAY, 2, None, 100),
        ("joint", MAY, 1, None, 100),
        ("own", MAY, 3, 7, 10),
        ("old", APRIL, 2, 7, 999),
        ("placeholder", MAY, 0, 7, 5),
        ("placeholder", MAY, 4, None, 5),
        (None, MAY, 5, None, 8),
    )
    assert run(queries.connected_client_groups, **history) == [
        (1, 1, 3, 100, 110),
        (2, 1, 3, 0, 110),
        (3, 1, 3, 10, 110),
        (4, 4, 1, 0, 0),
        (5, 5, 1, 0, 0),
    ]
