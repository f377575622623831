"""K-means customer segmentation based on account usage."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from counthouse.functions.money import safe_divide
from counthouse.functions.transactions import DEPOSIT, TRANSFER, is_completed, is_type
from counthouse.plans.models.features import feature_vector
from counthouse.plans.retail.customers import get_account_owners
from counthouse.workspace import materialize, run_concurrently

NUM_INITIALIZATIONS = 4


def compute_customer_usage(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate completed transactions per customer: count, mean amount, and deposit and transfer shares."""
    account_totals = (
        transactions.where(is_completed() & (col("amount") > 0))
        .groupBy("account_id")
        .agg(
            count("*").alias("transactions"),
            F.sum("amount").alias("amount"),
            count_if(is_type(DEPOSIT)).alias("deposits"),
            count_if(is_type(TRANSFER)).alias("transfers"),
        )
    )
    transaction_count = F.sum("transactions")
    return (
        account_totals.join(get_account_owners(accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            transaction_count.alias("transaction_count"),
            safe_divide(F.sum("amount"), transaction_count).alias("mean_amount"),
            safe_divide(F.sum("deposits"), transaction_count).alias("deposit_share"),
            safe_divide(F.sum("transfers"), transaction_count).alias("transfer_share"),
        )
    )


def with_segment(
    customer_usage: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a zero-based `segment` column to the output of `compute_customer_usage`.

    Counts and amounts are log-transformed so that a few high-activity outliers do not form their
    own cluster, and all four features are standardized to carry equal weight. K-means is sensitive
    to initialization, so several models are fitted and the one with the lowest training cost is used.
    """
    customers = materialize(customer_usage)
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    feature_columns = [
        log("transaction_count"),
        log("mean_amount"),
        "deposit_share",
        "transfer_share",
    ]
    assembled = customers.withColumn("measures", feature_vector(feature_columns))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=num_segments, maxIter=100, tol=0.005, seed=seed + seed_offset
        ).fit(scaled)

    models = run_concurrently(
        scaled.sparkSession,
        *(partial(fit_kmeans, i) for i in range(NUM_INITIALIZATIONS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(
        *customers.columns, col("prediction").alias("segment")
    )
