"""Graph analyses of accounts linked by completed transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from counthouse.functions.money import coalesce_zero, sum_money
from counthouse.functions.transactions import (
    DEPOSIT,
    REVERSED,
    is_type,
    get_completed_transfers,
)
from counthouse.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from counthouse.operators.skew import join_lookup
from counthouse.workspace import materialize


def _aggregate_flows(transactions: DataFrame) -> DataFrame:
    """Sum completed transfers into one weighted edge per payer and payee."""
    transfers = get_completed_transfers(transactions).selectExpr(
        "payer AS source", "payee AS target", "amount"
    )
    return materialize(
        transfers.groupBy("source", "target").agg(sum_money("amount").alias("weight"))
    )


def find_payment_networks(transactions: DataFrame) -> DataFrame:
    """Return each account's connected component, with the component's size and total transfer amount."""
    flows = _aggregate_flows(transactions)
    account_components = connected_components(flows)
    sent_totals = flows.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("sent")
    )
    network_totals = (
        account_components.join(sent_totals, "node", "left")
        .groupBy("component")
        .agg(
            count("*").alias("network_size"), sum_money("sent").alias("network_amount")
        )
    )
    return join_lookup(account_components, network_totals, "component").selectExpr(
        "node AS account_id",
        "component AS network_id",
        "network_size",
        "network_amount",
    )


def compute_account_pagerank(
    transactions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each account's amount-weighted PageRank and number of distinct payers."""
    flows = _aggregate_flows(transactions)
    payer_counts = flows.groupBy(col("target").alias("node")).count()
    scores = page_rank(flows, iterations).join(payer_counts, "node", "left")
    return scores.select(
        col("node").alias("account_id"),
        "score",
        coalesce_zero("count").alias("payer_count"),
    )


def trace_reversed_deposits(transactions: DataFrame, max_hops: int = 6) -> DataFrame:
    """Find accounts reachable from a reversed deposit, with earliest arrival time and minimum hop count.

    Paths must be chronological: funds can only leave an account after they have arrived.
    """
    start_nodes = (
        transactions.where(is_type(DEPOSIT) & (col("status") == REVERSED))
        .where(isnotnull("created_at"))
        .groupBy(col("account_id").alias("node"))
        .agg(F.min("created_at").alias("at"))
    )
    transfers = get_completed_transfers(transactions).selectExpr(
        "payer AS source", "payee AS target", "created_at AS at"
    )
    return find_earliest_arrivals(
        start_nodes, materialize(transfers), max_hops
    ).selectExpr("node AS account_id", "at AS earliest_at", "steps AS fewest_transfers")
