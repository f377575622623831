"""Star schema reports over the warehouse marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
)

from counthouse.functions.money import coalesce_zero
from counthouse.operators.asof import join_as_of
from counthouse.operators.union import union_all
from counthouse.plans.warehouse.daily import DIMENSIONS, FACT, Warehouse
from counthouse.plans.warehouse.staging import ACCOUNTS, CUSTOMERS


def count_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Return `total_rows` for each mart, plus `current_rows` for dimensions."""
    return union_all(
        warehouse.read(mart).agg(
            lit(mart).alias("mart"),
            count("*").alias("total_rows"),
            (count_if("is_current") if mart in DIMENSIONS else lit(None)).alias(
                "current_rows"
            ),
        )
        for mart in warehouse.marts
    )


def build_customer_star(warehouse: Warehouse) -> DataFrame:
    """Return one row per current customer with account and transaction metrics."""
    account_counts = (
        warehouse.read("dim_accounts")
        .where("is_current")
        .groupBy("customer_id")
        .count()
    )
    transaction_stats = (
        warehouse.read(FACT)
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            F.max("amount").alias("largest_amount"),
            F.max("transaction_time").alias("last_transaction_time"),
        )
    )
    return (
        warehouse.read("dim_customers")
        .where("is_current")
        .join(account_counts, "customer_id", "left")
        .join(transaction_stats, "customer_id", "left")
        .select(
            "customer_id",
            "email",
            coalesce_zero("count").alias("account_count"),
            coalesce_zero("transactions").alias("transaction_count"),
            "largest_amount",
            "last_transaction_time",
        )
    )


def with_account_version_asof(
    transactions: DataFrame, dim_accounts: DataFrame
) -> DataFrame:
    """Join each transaction to its point-in-time account version and the account's current owner.

    Account versions are contiguous, so the as-of join only needs `effective_from`.
    """
    version_columns = ["effective_from", "customer_id", "account_type", "balance"]
    versions = dim_accounts.withColumn("account_id", col("account_id").cast("bigint"))
    current_owners = versions.where("is_current").select(
        "account_id", col("customer_id").alias("current_customer_id")
    )
    enriched = join_as_of(
        transactions.select(
            col("id").alias("transaction_id"), "account_id", "created_at"
        ),
        versions.select("account_id", *version_columns),
        keys=["account_id"],
        row_time="created_at",
        event_time="effective_from",
    )
    return enriched.join(current_owners, "account_id", "left").select(
        *enriched.columns, "current_customer_id"
    )


def build_holder_history(
    dim_accounts: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Split account versions at each change to the holder's name or email, and attach those attributes.

    Each customer's history is padded with a placeholder interval before the first version. It then
    covers all time, so the interval join splits each account version without leaving gaps.
    """
    holders = dim_customers.selectExpr(
        "customer_id AS holder_id",
        "effective_from AS since",
        "effective_to AS until",
        *CUSTOMERS.tracked,
    )
    placeholders = holders.groupBy("holder_id").agg(F.min("since").alias("until"))
    overlaps = expr(
        "customer_id = holder_id AND (since >= effective_to OR until <= effective_from) IS NOT TRUE"
    )
    return dim_accounts.join(
        holders.unionByName(placeholders, allowMissingColumns=True), overlaps, "left"
    ).select(
        "account_id",
        greatest("effective_from", "since").alias("valid_from"),
        least("effective_to", "until").alias("valid_to"),
        *ACCOUNTS.tracked,
        *CUSTOMERS.tracked,
        isnotnull("since").alias("holder_known"),
    )
