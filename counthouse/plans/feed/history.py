"""Build history from the change log, including the intraday states and deletes that snapshots miss."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from counthouse.functions.columns import is_distinct_from
from counthouse.functions.money import MONEY_TOTAL, coalesce_zero
from counthouse.operators.latest import first_per_key, greatest_per_key
from counthouse.operators.ordered import OrderedGroups
from counthouse.plans.feed.decode import decode_table_changes
from counthouse.plans.feed.replay import LOG_ORDER
from counthouse.workspace import materialize

ACCOUNT_VALUE_COLUMNS = ("customer_id", "account_type", "balance", "currency")
AUDITED_FIELDS = ("first_name", "last_name", "email")
DEPOSIT_BOOK_KEY = ("account_type", "currency")


def _deduplicate_and_order_changes(changes: DataFrame) -> OrderedGroups:
    """Deduplicate redelivered changes and group them by row id in commit order."""
    deduplicated = first_per_key(changes, ["id", "lsn"], ["msg_id"])
    change_log = materialize(
        deduplicated.drop("msg_id", "arrived_at", "op", "created_at")
    )
    return OrderedGroups.of(change_log, ["id"], ["lsn"])


def build_account_versions(messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, with validity intervals based on commit timestamps."""
    # A deleted account has a null state, so both a delete and a later re-insert count as changes.
    state = when(~col("is_delete"), struct(*ACCOUNT_VALUE_COLUMNS))
    state_changes = (
        _deduplicate_and_order_changes(decode_table_changes(messages, "accounts"))
        .with_previous("state_before", state)
        .where(is_distinct_from(state, "state_before"))
        .with_next("ending", struct("committed_at", "is_delete"))
        .to_frame()
    )
    ended_by = when(col("ending.is_delete"), "delete").when(
        isnotnull("ending"), "update"
    )
    return state_changes.where("NOT is_delete").select(
        col("id").alias("account_id"),
        "lsn",
        *ACCOUNT_VALUE_COLUMNS,
        col("committed_at").alias("valid_from"),
        col("ending.committed_at").alias("valid_to"),
        ended_by.alias("ended_by"),
    )


def build_customer_audit_trail(messages: DataFrame) -> DataFrame:
    """Return one row per change to a name or email field, with the old and new values."""
    change_log = _deduplicate_and_order_changes(
        decode_table_changes(messages, "customers").where("NOT is_delete")
    )
    changes_with_previous = change_log.with_previous(
        "before", struct(*AUDITED_FIELDS)
    ).to_frame()
    audit_entries = [
        struct(
            lit(name).alias("field_name"),
            col("committed_at").alias("changed_at"),
            col(f"before.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in AUDITED_FIELDS
    ]
    return (
        changes_with_previous.where(isnotnull("before"))
        .select(col("id").alias("customer_id"), "lsn", inline(array(*audit_entries)))
        .where(is_distinct_from("old_value", "new_value"))
    )


def build_deposit_book(
    messages: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day account counts and total balances by account type and currency.

    To avoid a row per account per day, each state emits a positive delta when it starts and a negative
    one when it ends. The daily sums are accumulated and forward-filled over days with no changes.
    """
    start_delta = struct(col("day"), lit(1).alias("sign"))
    end_delta = struct(col("next_day").alias("day"), lit(-1).alias("sign"))
    daily_deltas = (
        _get_end_of_day_states(
            decode_table_changes(messages, "accounts"), start_date, end_date
        )
        .select(*DEPOSIT_BOOK_KEY, "balance", inline(array(start_delta, end_delta)))
        .where(isnotnull("day"))
        .groupBy(*DEPOSIT_BOOK_KEY, "day")
        .agg(
            F.sum("sign").alias("accounts"),
            F.sum(expr("sign * balance")).alias("balance"),
        )
    )
    book_window = Window.partitionBy(*DEPOSIT_BOOK_KEY).orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "account_count": F.sum("accounts").over(book_window),
            "total_balance": coalesce_zero(F.sum("balance").over(book_window)).cast(
                MONEY_TOTAL
            ),
            "holds_until": coalesce(
                date_sub(lead("day").over(book_window), 1), lit(end_date)
            ),
        }
    )
    return running_totals.where("account_count > 0").select(
        explode(sequence("day", "holds_until")).alias("book_date"),
        *DEPOSIT_BOOK_KEY,
        "account_count",
        "total_balance",
    )


def _get_end_of_day_states(
    changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return end-of-day states, each valid from `day` (inclusive) to `next_day` (exclusive)."""
    commit_date = to_date("committed_at")
    dated_changes = changes.where(commit_date <= end_date).withColumn(
        "day", greatest(commit_date, lit(start_date))
    )
    # Reduce to one row per account and day so that hot accounts cannot skew the window below.
    latest_per_day = greatest_per_key(dated_changes, ["id", "day"], LOG_ORDER)
    account_window = Window.partitionBy("id").orderBy("day")
    log_position = struct(*LOG_ORDER)
    return (
        latest_per_day.withColumn(
            "is_newest", log_position == F.max(log_position).over(account_window)
        )
        .where("is_newest")
        .withColumn("next_day", lead("day").over(account_window))
        .where("NOT is_delete")
    )
