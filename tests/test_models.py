"""Backtest the models against actual outcomes and check their behavior on sparse or edge-case data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from counthouse import Sources
from counthouse.plans import REPORTING_DATE
from counthouse.plans.models import (
    activity,
    anomalies,
    delinquency,
    offers,
    queries,
    risk_weights,
)
from counthouse.sql_definitions import get_sql_definition
from tests.awkward_bank import EdgeCaseBankGenerator
from tests.builders import at, make_df, collect_sorted_rows, make_source_df, write_bank
from tests.comparison import assert_matches_sql, assert_same_rows

# Each model's output column and its valid range (inclusive).
MODEL_OUTPUT_RANGES = {
    queries.delinquency_model: ("probability", 0, 1),
    queries.risk_weight_model: ("predicted_weight", 0, 1.25),
    queries.customer_segments: ("segment", 0, 3),
    queries.account_activity_forecast: ("forecast", 0, 1000),
    queries.next_product_offers: ("offer_rank", 1, 3),
    queries.transaction_anomalies: ("anomaly_score", 0, 100),
}

# Models keyed by the name of the SQL definition for their non-prediction columns.
FACTS = {
    "loan_outcomes": queries.delinquency_model,
    "delivered_weights": queries.risk_weight_model,
    "customer_usage": queries.customer_segments,
    "account_activity": queries.account_activity_forecast,
}


@pytest.fixture(scope="module")
def bank(spark, larger_bank) -> Sources:
    return Sources(spark, larger_bank)


@pytest.mark.parametrize("rows_per_table", [0, 12, 10_000])
@pytest.mark.parametrize("model", MODEL_OUTPUT_RANGES)
def test_predictions_are_non_null_and_in_range_on_sparse_or_edge_case_data(
    spark, tmp_path, model, rows_per_table
):
    tables = {
        name: rows[:rows_per_table]
        for name, rows in EdgeCaseBankGenerator(seed=5).tables().items()
    }
    column, lower_bound, upper_bound = MODEL_OUTPUT_RANGES[model]
    predictions = collect_sorted_rows(
        model(spark, write_bank(tmp_path, **tables)), column
    )
    assert all(lower_bound <= value <= upper_bound for (value,) in predictions)


@pytest.mark.parametrize("name", FACTS)
@pytest.mark.parametrize("data", ["sample_bank", "awkward_bank"])
def test_non_prediction_columns_match_sql(request, spark, name, data):
    model = FACTS[name]
    data_dir = request.getfixturevalue(data)
    facts_df = model(spark, data_dir).drop(MODEL_OUTPUT_RANGES[model][0])
    assert assert_matches_sql(facts_df, get_sql_definition(name), data_dir) > 0


def test_delinquency_scores_meet_auc_and_calibration_targets_without_leakage(bank):
    scoring_date = queries.SCORING_DATE
    result_df = delinquency.score_loans(bank.loans(), scoring_date)
    scores = result_df.toPandas()
    num_bad = scores.went_bad.sum()
    num_good = (~scores.went_bad).sum()
    auc = (
        scores.probability.rank()[scores.went_bad].sum() - num_bad * (num_bad + 1) / 2
    ) / (num_bad * num_good)
    assert auc >= 0.7
    assert 0.75 <= scores.probability.mean() / scores.went_bad.mean() <= 1.33

    point_in_time_df = delinquency.score_loans(
        bank.loans().where(col("dt_processamento") <= scoring_date), scoring_date
    )
    assert_same_rows(
        collect_sorted_rows(point_in_time_df.drop("went_bad")),
        collect_sorted_rows(result_df.drop("went_bad")),
    )


@pytest.mark.parametrize("data", ["sample_bank", "larger_bank"])
def test_predicted_risk_weights_beat_mean_baseline_without_leakage(
    request, spark, data
):
    sources = Sources(spark, request.getfixturevalue(data))
    result_df = risk_weights.predict_risk_weights(
        sources.margins(), sources.risk_weights(), REPORTING_DATE
    )
    labeled = result_df.toPandas().dropna()
    mae = (labeled.predicted_weight - labeled.actual_weight).abs().mean()
    assert (
        mae <= 0.5 * (labeled.actual_weight.mean() - labeled.actual_weight).abs().mean()
    )

    prior_weights_df = sources.risk_weights().where(
        col("dt_processamento") < REPORTING_DATE
    )
    point_in_time_df = risk_weights.predict_risk_weights(
        sources.margins(), prior_weights_df, REPORTING_DATE
    )
    assert_same_rows(
        collect_sorted_rows(point_in_time_df.drop("actual_weight")),
        collect_sorted_rows(result_df.drop("actual_weight")),
    )


@pytest.mark.parametrize("data", ["sample_bank", "larger_bank"])
def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    request, spark, data
):
    customers = queries.customer_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    log_features = np.log(customers[["transaction_count", "mean_amount"]])
    features = log_features.join(customers[["deposit_share", "transfer_share"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.45 * features.size
    )


def test_activity_forecast_beats_naive_baseline_without_leakage(bank):
    forecast_start = queries.FORECAST_START
    result_df = activity.forecast_activity(bank.transactions(), forecast_start)
    accounts = result_df.toPandas()

    def rmsle(forecast: pd.Series) -> float:
        return np.sqrt(
            ((np.log1p(forecast) - np.log1p(accounts.actual_count)) ** 2).mean()
        )

    assert rmsle(accounts.forecast) <= 0.87 * rmsle(accounts.recent_count)
    point_in_time_df = activity.forecast_activity(
        bank.transactions().where(col("created_at") < forecast_start), forecast_start
    )
    assert_same_rows(
        collect_sorted_rows(point_in_time_df.drop("actual_count")),
        collect_sorted_rows(result_df.drop("actual_count")),
    )


def test_offer_hit_rate_beats_popularity_baseline(bank):
    def collect_products_by_unit(df) -> pd.Series:
        return df.toPandas().groupby("c_nuc").c_produto.agg(set)

    holdings_df = offers.get_holdings(bank.margins(), queries.CAMPAIGN_DATE)
    held_products = collect_products_by_unit(holdings_df)
    offered_products = collect_products_by_unit(offers.recommend_offers(holdings_df))
    all_time_products = collect_products_by_unit(
        offers.get_holdings(
            bank.margins(), queries.CAMPAIGN_DATE + timedelta(days=3650)
        )
    )
    popular_products = held_products.explode().value_counts().index
    assert all(
        len(offered_products[unit] - products) == 3
        for unit, products in held_products.items()
    )

    model_hits = baseline_hits = 0
    for unit, products in held_products.items():
        model_hits += bool(all_time_products[unit] & offered_products[unit])
        baseline_hits += bool(
            all_time_products[unit].intersection(
                [p for p in popular_products if p not in products][:3]
            )
        )
    assert model_hits >= 1.3 * baseline_hits


def test_offers_use_co_occurrence_for_rarest_products(spark):
    common_holdings = [
        (1000 + 40 * product + unit, product)
        for product in range(500)
        for unit in range(40)
    ]
    rare_holdings = [
        (unit, product) for unit in range(1, 31) for product in (9001, 9002)
    ]
    holdings_df = make_df(
        spark,
        "c_nuc bigint, c_produto bigint",
        [*common_holdings, *rare_holdings, (31, 9001)],
    )
    assert collect_sorted_rows(
        offers.recommend_offers(holdings_df).where("c_nuc = 31")
    ) == [(31, 1, 9002), (31, 2, 0), (31, 3, 1)]


def test_offers_exclude_products_already_held(spark):
    baskets = {
        1: [10, 20, 30, 40, 50],
        2: [10, 20, 30, 40],
        3: [10, 20, 30],
        4: [10, 20],
        5: [10],
    }
    holdings_df = make_df(
        spark,
        "c_nuc bigint, c_produto bigint",
        [(u, p) for u in baskets for p in baskets[u]],
    )
    assert collect_sorted_rows(offers.recommend_offers(holdings_df, offers=2)) == [
        (2, 1, 50),
        (3, 1, 40),
        (3, 2, 50),
        (4, 1, 30),
        (4, 2, 40),
        (5, 1, 20),
        (5, 2, 30),
    ]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    def make_payment(id_: int, account_id: int, **overrides) -> dict:
        """Build a transfer: by default a small daytime one for odd account IDs, a large nighttime one for even."""
        hour, amount = (13, 20) if account_id % 2 else (1, 5000)
        return {
            "id": id_,
            "account_id": account_id,
            "txn_type": "TRANSFER",
            "amount": amount * (100 + id_ % 7) / 100,
            "related_account_id": account_id % 6 + 1,
            "created_at": at("2025-04-01") + timedelta(days=id_ % 50, hours=hour),
        } | overrides

    anomalous_payments = [
        make_payment(1001, 1, amount=5000),
        make_payment(1002, 3, created_at=at("2025-04-09 01:00")),
        make_payment(1003, 5, related_account_id=999),
    ]
    normal_payments = [make_payment(id_, id_ % 6 + 1) for id_ in range(600)] + [
        make_payment(600, 1, created_at=None)
    ]
    scored_df = anomalies.score_transactions(
        make_source_df(
            spark, "bank_transactions", normal_payments + anomalous_payments
        ),
        make_source_df(
            spark,
            "bank_accounts",
            [{"id": id_, "account_type": "CHECKING"} for id_ in range(7)],
        ),
    )
    assert scored_df.count() == len(normal_payments) + len(anomalous_payments)
    top_anomalies_df = scored_df.orderBy(desc("anomaly_score")).limit(3)
    reasons = collect_sorted_rows(top_anomalies_df, "transaction_id", "main_reason")
    assert reasons == [(1001, "amount"), (1002, "timing"), (1003, "payee")]
