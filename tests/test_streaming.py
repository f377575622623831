"""Test that streaming results are independent of row order, batch boundaries and where a job fails."""

import random

import pytest

from counthouse import Sources
from counthouse.sql_definitions import get_sql_definition
from counthouse.streaming.account_mirror import AccountMirror
from counthouse.streaming.account_sessions import AccountSessions
from counthouse.streaming.account_snapshots import AccountSnapshots
from counthouse.streaming.hourly_totals import HourlyTotals
from counthouse.streaming.pass_through import PassThroughTransfers
from counthouse.streaming.settlement_times import SettlementTimes
from counthouse.streaming.velocity_alerts import VelocityAlerts
from tests.awkward_bank import EdgeCaseBankGenerator
from tests.builders import at, change, append_source_file, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.failures import stopped_before_publishing

JOBS = {
    "stream_account_mirror": (AccountMirror, "bank_changes"),
    "stream_account_snapshots": (AccountSnapshots, "bank_changes"),
    "stream_hourly_totals": (HourlyTotals, "bank_changes"),
    "stream_settlement_times": (SettlementTimes, "bank_changes"),
    "stream_account_sessions": (AccountSessions, "bank_transactions"),
    "stream_velocity_alerts": (VelocityAlerts, "bank_transactions"),
    "stream_pass_through_transfers": (PassThroughTransfers, "bank_transactions"),
}


def transfer(
    id_: int, created_at: str, amount: float, payer: int = 1, payee: int = 2
) -> dict:
    return {
        "id": id_,
        "account_id": payer,
        "related_account_id": payee,
        "txn_type": "TRANSFER",
        "status": "COMPLETED",
        "amount": amount,
        "created_at": at(created_at),
    }


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends a batch to a job's source, runs the job and returns its result."""

    def run_batch(job_name: str, *rows: dict):
        job_cls, source_table = JOBS[job_name]
        append_source_file(tmp_path, source_table, rows)
        return job_cls(spark, tmp_path / "job").catch_up(
            Sources(spark, tmp_path).stream(source_table)
        )

    return run_batch


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_with_shuffled_batches_and_failure_before_each_table_commit(
    spark, tmp_path, name
):
    job_cls, source_table = JOBS[name]
    rows = EdgeCaseBankGenerator(seed=3).tables()[source_table]
    random.Random(0).shuffle(rows)
    job = job_cls(spark, tmp_path / "job")

    def run_job():
        return job_cls(spark, job.folder).catch_up(
            Sources(spark, tmp_path).stream(source_table, files_per_batch=1)
        )

    batches = (rows[start::4] for start in range(4))
    append_source_file(tmp_path, source_table, next(batches))
    for stored_table in job.tables:
        run_job()
        append_source_file(tmp_path, source_table, next(batches))
        with stopped_before_publishing(stored_table):
            run_job()
    for batch in (*batches, []):
        append_source_file(tmp_path, source_table, batch)

    assert assert_matches_sql(run_job(), get_sql_definition(name), tmp_path) > 0


def test_snapshots_match_sql_with_arrival_order_batches_split_mid_day(tmp_path, feed):
    rows = sorted(
        EdgeCaseBankGenerator(seed=4).tables()["bank_changes"],
        key=lambda row: row["msg_ts"],
    )
    for start in range(0, len(rows), 150):
        snapshot_df = feed("stream_account_snapshots", *rows[start : start + 150])
    assert_matches_sql(
        snapshot_df, get_sql_definition("stream_account_snapshots"), tmp_path
    )


def test_change_reverted_same_day_in_later_batch_leaves_no_new_version(feed):
    feed(
        "stream_account_snapshots",
        change(1, "accounts", "2025-04-01 10:00", id=1, balance=10),
    )
    feed(
        "stream_account_snapshots",
        change(2, "accounts", "2025-04-02 10:00", id=1, balance=20),
    )
    snapshot_df = feed(
        "stream_account_snapshots",
        change(3, "accounts", "2025-04-02 11:00", id=1, balance=10),
    )
    assert collect_sorted_rows(snapshot_df, "balance", "valid_from", "valid_to") == [
        (10, at("2025-04-02"), None)
    ]


def test_stale_change_does_not_restore_deleted_account(feed):
    feed("stream_account_mirror", change(5, "accounts", "2025-04-01", "d", id=1))
    assert feed(
        "stream_account_mirror", change(4, "accounts", "2025-04-02", id=1)
    ).isEmpty()


def test_late_transaction_merges_sessions_across_midnight(feed):
    initial_transfers = [
        transfer(1, "2025-04-01 23:20", 1),
        transfer(2, "2025-04-02 00:20", 2),
    ]
    assert feed("stream_account_sessions", *initial_transfers).count() == 2
    merged_df = feed("stream_account_sessions", transfer(3, "2025-04-01 23:50", 4))
    assert collect_sorted_rows(merged_df) == [
        (1, at("2025-04-01 23:20"), at("2025-04-02 00:20"), 3, 7)
    ]


def test_correction_retracts_alerts_for_affected_windows(feed):
    assert (
        feed("stream_velocity_alerts", transfer(1, "2025-04-30 23:50", 2500)).count()
        == 4
    )
    alerts_df = feed("stream_velocity_alerts", transfer(2, "2025-05-01 00:00", -0.01))
    assert collect_sorted_rows(alerts_df, "period_start", "reason") == [
        (at("2025-04-30 23:00"), "amount")
    ]


def test_pass_through_pairs_match_regardless_of_arrival_order(feed):
    outbound = {"payer": 2, "payee": 3}
    feed(
        "stream_pass_through_transfers", transfer(2, "2025-04-02 00:30", 50, **outbound)
    )
    feed("stream_pass_through_transfers", transfer(1, "2025-04-01 23:30", 50))
    pairs_df = feed(
        "stream_pass_through_transfers",
        transfer(3, "2025-04-01 23:31", 50, **outbound),
        transfer(4, "2025-04-01 23:30", 50, **outbound),
        transfer(5, "2025-04-02 00:30:00.000001", 50, **outbound),
        transfer(6, "2025-04-01 23:40", 50.01, **outbound),
    )
    assert collect_sorted_rows(pairs_df, "in_id", "out_id") == [(1, 2), (1, 3)]
