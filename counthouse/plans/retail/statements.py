"""Account statements and duplicate transaction detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit, stack, struct, when

from counthouse.functions.money import MONEY_TOTAL
from counthouse.functions.transactions import (
    DEPOSIT,
    TRANSFER,
    WITHDRAWAL,
    is_completed,
    is_type,
)
from counthouse.operators.ordered import OrderedGroups


def build_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Return debits and credits for completed, timestamped transactions. A transfer produces one of each."""
    account_id = col("account_id")
    amount = col("amount")
    debit_account = when(is_type(WITHDRAWAL) | is_type(TRANSFER), account_id)
    credit_account = when(is_type(DEPOSIT), account_id).when(
        is_type(TRANSFER), col("related_account_id")
    )
    entries = stack(
        lit(2),
        lit("debit"),
        debit_account,
        -amount,
        lit("credit"),
        credit_account,
        amount,
    )
    return (
        transactions.where(is_completed() & isnotnull("created_at"))
        .select(
            "id", "created_at", entries.alias("side", "account_id", "signed_amount")
        )
        .where(isnotnull("account_id"))
        .selectExpr(
            "id AS transaction_id", "side", "account_id", "created_at", "signed_amount"
        )
    )


def build_statement_lines(transactions: DataFrame) -> DataFrame:
    """Return each account's ledger entries with chronological line numbers and a running net flow."""
    debit_first = desc("side")
    ledgers = OrderedGroups.of(
        build_ledger_entries(transactions),
        ["account_id"],
        ["created_at", "transaction_id", debit_first],
    )
    lines = ledgers.with_running_sums(
        {"line_no": lit(1), "running_net": "signed_amount"}
    )
    return lines.to_frame().withColumn(
        "running_net", col("running_net").cast(MONEY_TOTAL)
    )


def find_duplicate_orders(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return completed transactions that follow an identical one on the same account within `max_gap`.

    These are likely double submissions. Each is listed once with its immediate predecessor, so a
    burst of duplicates yields consecutive pairs rather than all pairs.
    """
    key_columns = ["account_id", "txn_type", "amount", "related_account_id"]
    completed = transactions.where(is_completed() & isnotnull("created_at"))
    transaction_groups = OrderedGroups.of(completed, key_columns, ["created_at", "id"])
    return (
        transaction_groups.with_previous("before", struct("id", "created_at"))
        .to_frame()
        .where(col("created_at") <= col("before.created_at") + max_gap)
        .selectExpr(
            "id AS transaction_id",
            *key_columns,
            "created_at",
            "before.id AS repeated_id",
            "before.created_at AS repeated_at",
        )
    )
