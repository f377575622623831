"""Transaction anomaly scores for fraud review.

Each transaction is scored against its account's other transactions (leave-one-out). Sparse histories
are smoothed toward the profile of all accounts of the same type. Each score is a natural-log
surprisal, 0 for typical behaviour, so scores are additive. Profiles are plain sums, which are partially
aggregated before any shuffle and do not require an account's transactions to be in one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from counthouse.functions.money import coalesce_zero
from counthouse.functions.transactions import TRANSFER, is_type
from counthouse.operators.skew import join_lookup
from counthouse.workspace import materialize

TIME_OF_DAY_BUCKETS = 8

# Transaction count at which an account's own profile has the same weight as its peer group's.
PEER_WEIGHT = 5.0

# Amounts have heavier tails than a normal distribution. The variance floor covers near-constant amounts.
DEGREES_OF_FREEDOM = 10
MIN_VARIANCE = 0.01

ANOMALY_REASONS = ("amount", "timing", "payee")


def score_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each transaction's amount, timing and payee scores, their sum `anomaly_score`, and `main_reason`."""
    features_df = transactions.withColumns(
        {
            "size": log1p(F.abs("amount")),
            "day_part": (hour("created_at") * TIME_OF_DAY_BUCKETS / 24).cast("int"),
            "payee": when(is_type(TRANSFER), col("related_account_id")),
        }
    )
    payee_stats = materialize(_compute_payee_stats(features_df, accounts))
    scores = {
        "amount_score": _amount_score(),
        "timing_score": _timing_score(),
        "payee_score": _payee_score(),
    }
    max_score = greatest(*scores)
    reasons = [
        when((max_score > 0) & (col(f"{name}_score") == max_score), name)
        for name in ANOMALY_REASONS
    ]
    return (
        join_lookup(
            features_df,
            _build_account_profiles(features_df, payee_stats, accounts),
            "account_id",
        )
        .join(payee_stats, ["account_id", "payee"], "left")
        .withColumns({name: coalesce_zero(score) for name, score in scores.items()})
        .select(
            col("id").alias("transaction_id"),
            "account_id",
            "created_at",
            "amount",
            *scores,
            sum(map(col, scores)).alias("anomaly_score"),
            coalesce(*reasons).alias("main_reason"),
        )
    )


def _compute_payee_stats(features_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count transfers per account and payee, and flag payees external to the bank."""
    internal_payees = accounts.selectExpr("id AS payee", "false AS is_foreign")
    return (
        features_df.where(isnotnull("payee"))
        .groupBy("account_id", "payee")
        .agg(count("*").alias("times_paid"))
        .join(internal_payees, "payee", "left")
        .fillna({"is_foreign": True})
    )


def _build_account_profiles(
    features_df: DataFrame, payee_stats: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each account's aggregates (`own`) and the aggregates for its account type (`peers`)."""
    activity_stats = features_df.groupBy("account_id").agg(
        count("*").alias("count"),
        F.sum("size").alias("sizes"),
        F.sum(col("size") ** 2).alias("squares"),
        count("day_part").alias("timed"),
        *(
            count_if(col("day_part") == bucket).alias(f"part_{bucket}")
            for bucket in range(TIME_OF_DAY_BUCKETS)
        ),
    )
    transfer_stats = payee_stats.groupBy("account_id").agg(
        F.sum("times_paid").alias("transfers"),
        count_if(col("times_paid") == 1).alias("one_off"),
        F.sum(when(col("is_foreign"), col("times_paid"))).alias("foreign"),
    )
    account_stats = materialize(
        activity_stats.join(transfer_stats, "account_id", "left")
        .join(
            accounts.selectExpr("id AS account_id", "account_type"),
            "account_id",
            "left",
        )
        .fillna(0)
        .fillna({"account_type": "unknown"})
    )
    sum_cols = [
        name
        for name in account_stats.columns
        if name not in ("account_id", "account_type")
    ]
    peer_stats = account_stats.groupBy("account_type").agg(
        struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("peers")
    )
    return join_lookup(account_stats, peer_stats, "account_type").select(
        "account_id", struct(*sum_cols).alias("own"), "peers"
    )


def _smoothed_mean(account_sum: Column, peer_sum: Column, count_field: str) -> Column:
    """Convert an account's leave-one-out sum to a mean, smoothed toward the peer group mean."""
    peer_mean = try_divide(peer_sum, f"peers.{count_field}")
    return (account_sum + PEER_WEIGHT * peer_mean) / (
        col(f"own.{count_field}") - 1 + PEER_WEIGHT
    )


def _amount_score() -> Column:
    """Return the surprisal of the log amount under a Student's t distribution."""
    log_amount = col("size")
    mean = _smoothed_mean(col("own.sizes") - log_amount, col("peers.sizes"), "count")
    mean_square = _smoothed_mean(
        col("own.squares") - log_amount**2, col("peers.squares"), "count"
    )
    variance = greatest(mean_square - mean**2, lit(MIN_VARIANCE))
    return (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((log_amount - mean) ** 2 / variance / DEGREES_OF_FREEDOM)
    )


def _timing_score() -> Column:
    """Score the rarity of the time-of-day bucket for the account, relative to a uniform distribution."""

    def get_bucket_count(profile: str) -> Column:
        return get(
            array(
                *(f"{profile}.part_{bucket}" for bucket in range(TIME_OF_DAY_BUCKETS))
            ),
            "day_part",
        )

    share = _smoothed_mean(
        get_bucket_count("own") - 1, get_bucket_count("peers"), "timed"
    )
    return greatest(-log(share * TIME_OF_DAY_BUCKETS), lit(0.0))


def _payee_score() -> Column:
    """Score transfers to one-off and external payees by how rare each kind is for the account,
    and return the sum of the two scores."""
    one_off = -log(
        _smoothed_mean(col("own.one_off") - 1, col("peers.one_off"), "transfers")
    )
    external = -log(
        _smoothed_mean(col("own.foreign") - 1, col("peers.foreign"), "transfers")
    )
    return coalesce_zero(when(col("times_paid") == 1, one_off)) + coalesce_zero(
        when(col("is_foreign"), external)
    )
