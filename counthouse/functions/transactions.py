"""Transaction types, statuses and filters. String comparisons require an exact match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

DEPOSIT = "DEPOSIT"
WITHDRAWAL = "WITHDRAWAL"
TRANSFER = "TRANSFER"
COMPLETED = "COMPLETED"
PENDING = "PENDING"
REVERSED = "REVERSED"


def is_completed() -> Column:
    return col("status") == COMPLETED


def is_type(txn_type: str) -> Column:
    return col("txn_type") == txn_type


def get_completed_transfers(transactions: DataFrame) -> DataFrame:
    """Return completed transfers of a positive amount between distinct `payer` and `payee` accounts."""
    is_valid_transfer = expr("amount > 0 AND related_account_id <> account_id")
    return transactions.where(
        is_type(TRANSFER) & is_completed() & is_valid_transfer
    ).selectExpr(
        "id",
        "account_id AS payer",
        "related_account_id AS payee",
        "amount",
        "created_at",
    )
