"""Staging layer: parse semi-structured raw records into typed columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc_nulls_first,
    desc_nulls_last,
    when,
)

from counthouse.functions.json_fields import read_field
from counthouse.operators.latest import first_per_key, greatest_per_key
from counthouse.plans.feed.raw import EXTRACT

ID_AS_TEXT = "id as text"

# Sorts extract rows before all CDC events when records are ranked by LSN alone.
PRE_CDC_LSN = -1


@dataclass(frozen=True)
class StagingEntity:
    """Staging configuration for one raw table.

    `columns` maps each staged column to its raw field and data type. The latest record for a key
    is the one with the highest values in the `precedence` columns. A snapshot creates a new
    version when any of the `tracked` columns changes.
    """

    table: str
    key: str
    columns: Mapping[str, tuple[str, str]]
    precedence: Sequence[str]
    tracked: Sequence[str] = ()

    def records(self, raw: DataFrame) -> DataFrame:
        """Return all typed records for the table, with their LSN, message ID and arrival time."""
        lsn = when(col("origin") == EXTRACT, PRE_CDC_LSN).otherwise(col("lsn"))
        return self._typed(raw, lsn.alias("lsn"), "msg_id", "arrived_at")

    def latest(self, raw: DataFrame) -> DataFrame:
        """Return the latest record per key. Null keys are treated as a single group."""
        return greatest_per_key(self.records(raw), [self.key], self.precedence)

    def latest_with_extracts(self, raw: DataFrame) -> DataFrame:
        """Return the latest record per key with its `origin`, allowing for extracts ahead of the CDC feed.

        Each key's latest CDC event is compared with its latest extract row. Where `latest` would
        decide by LSN, the event wins only if it was committed at or after the extract time.
        """
        records = self._typed(raw, "lsn", "msg_id", "committed_at", "origin")
        latest_per_origin = greatest_per_key(
            records, [self.key, "origin"], self.precedence
        )
        value_order = [
            desc_nulls_first(name) for name in self.precedence if name in self.columns
        ]
        commit_order = [desc_nulls_last("committed_at"), col("origin") == EXTRACT]
        return first_per_key(
            latest_per_origin, [self.key], [*value_order, *commit_order]
        )

    def _typed(self, raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
        typed_columns = [
            _read(*field_spec).alias(name) for name, field_spec in self.columns.items()
        ]
        return raw.where(col("table_name") == self.table).select(
            *typed_columns, *extra_columns
        )


def _read(field: str, data_type: str) -> Column:
    if data_type == ID_AS_TEXT:
        return read_field("image", field, "bigint").cast("string")
    return read_field("image", field, data_type)


# Updates do not change created_at, so the LSN is the tiebreaker between versions of a row.
CUSTOMERS = StagingEntity(
    table="customers",
    key="customer_id",
    columns={
        "customer_id": ("id", ID_AS_TEXT),
        "first_name": ("first_name", "string"),
        "last_name": ("last_name", "string"),
        "email": ("email", "string"),
        "created_at": ("created_at", "timestamp"),
    },
    precedence=("created_at", "lsn", "msg_id"),
    tracked=("first_name", "last_name", "email"),
)
ACCOUNTS = StagingEntity(
    table="accounts",
    key="account_id",
    columns={
        "account_id": ("id", ID_AS_TEXT),
        "customer_id": ("customer_id", ID_AS_TEXT),
        "account_type": ("account_type", "string"),
        "balance": ("balance", "double"),
        "currency": ("currency", "string"),
        "created_at": ("created_at", "timestamp"),
    },
    precedence=("created_at", "lsn", "msg_id"),
    tracked=("customer_id", "account_type", "balance"),
)
TRANSACTIONS = StagingEntity(
    table="transactions",
    key="transaction_id",
    columns={
        "transaction_id": ("id", ID_AS_TEXT),
        "account_id": ("account_id", ID_AS_TEXT),
        "amount": ("amount", "double"),
        "transaction_type": ("txn_type", "string"),
        "related_account_id": ("related_account_id", ID_AS_TEXT),
        "status": ("status", "string"),
        "transaction_time": ("created_at", "timestamp"),
    },
    precedence=("lsn", "msg_id"),
)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record per customer and register the temp view `stg_customers`."""
    return _as_view(CUSTOMERS, CUSTOMERS.latest(raw))


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Return the latest record per account and register the temp view `stg_accounts`."""
    return _as_view(ACCOUNTS, ACCOUNTS.latest(raw))


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Return all transaction records, including duplicates, and register the temp view `stg_transactions`."""
    return _as_view(TRANSACTIONS, TRANSACTIONS.records(raw))


def stage_all(raw: DataFrame) -> None:
    """Register all three staging views over raw tables that may contain both extracts and CDC events."""
    for entity in (CUSTOMERS, ACCOUNTS):
        _as_view(entity, entity.latest_with_extracts(raw))
    stage_transactions(raw)


def _as_view(entity: StagingEntity, records: DataFrame) -> DataFrame:
    staged = records.select(
        *entity.columns, current_timestamp().alias("load_timestamp")
    )
    staged.createOrReplaceTempView(f"stg_{entity.table}")
    return staged
