"""Customer holdings and activity metrics.

Transactions are pre-aggregated per account before the join to account owners. This limits skew:
even the busiest account contributes only one row per distinct payee or week.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, trunc, when

from counthouse.functions.columns import holds
from counthouse.functions.dates import to_utc, week_start
from counthouse.functions.money import safe_divide, sum_money
from counthouse.functions.transactions import (
    DEPOSIT,
    TRANSFER,
    WITHDRAWAL,
    is_completed,
    is_type,
)

DORMANT_AFTER = timedelta(days=30)
FLOW_TRANSACTION_TYPES = {
    "deposited": DEPOSIT,
    "withdrawn": WITHDRAWAL,
    "transferred": TRANSFER,
}


def get_account_owners(accounts: DataFrame) -> DataFrame:
    return accounts.select(col("id").alias("account_id"), "customer_id")


def build_customer_overview(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per customer. A customer is dormant after 30 days without a completed transaction."""
    holdings = accounts.groupBy("customer_id").agg(
        count("*").alias("account_count"),
        sum_money("balance", where=col("currency") == "USD").alias("usd_balance"),
    )
    activity = (
        transactions.where(is_completed())
        .groupBy(
            "account_id",
            when(is_type(TRANSFER), col("related_account_id")).alias("payee"),
        )
        .agg(
            count("*").alias("transaction_count"),
            *(
                sum_money("amount", where=is_type(txn_type)).alias(name)
                for name, txn_type in FLOW_TRANSACTION_TYPES.items()
            ),
            F.max("created_at").alias("last_activity"),
        )
        .join(get_account_owners(accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            *(sum_money(name).alias(name) for name in FLOW_TRANSACTION_TYPES),
            count_distinct("payee").alias("payee_count"),
            F.max("last_activity").alias("last_activity"),
        )
    )
    return (
        customers.select(col("id").alias("customer_id"))
        .join(holdings, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0)
        .withColumn(
            "is_dormant", ~holds(col("last_activity") >= to_utc(as_of) - DORMANT_AFTER)
        )
    )


def compute_cohort_activity(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the weekly share of active customers for each monthly signup cohort."""
    cohorts = customers.where(isnotnull("created_at")).select(
        col("id").alias("customer_id"),
        trunc("created_at", "month").alias("cohort_month"),
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        transactions.where(is_completed() & isnotnull("created_at"))
        .select("account_id", week_start("created_at").alias("week_start"))
        .distinct()
        .join(get_account_owners(accounts).join(cohorts, "customer_id"), "account_id")
        .groupBy("cohort_month", "week_start")
        .agg(count_distinct("customer_id").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "week_start",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("active_share"),
        )
    )
