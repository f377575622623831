"""Compare estimates with exact counts on edge-case data and on data large enough to saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from counthouse import Sources
from counthouse.plans.estimates.distinct_counts import (
    ActivitySketches,
    estimate_borrowers_by_level,
)
from counthouse.plans.estimates.distributions import (
    estimate_amount_quantiles,
    find_hot_keys,
)
from counthouse.sql_definitions import get_sql_definition
from tests.builders import collect_sorted_rows, make_source_df
from tests.comparison import run_sql


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(params=["awkward", "many"])
def transactions(request, spark, awkward_bank) -> DataFrame:
    if request.param == "awkward":
        return Sources(spark, awkward_bank).transactions()
    return spark.range(200_000).selectExpr(
        "pmod(xxhash64(id), 90000) AS account_id",
        "'DEPOSIT' AS txn_type",
        "CAST(pmod(xxhash64(id, 1), 10000000) / 100 AS decimal(18,2)) AS amount",
        "timestamp'2025-04-07 12:00:00' + make_dt_interval(id % 9) AS created_at",
    )


def test_active_account_estimates_approximate_exact_counts(
    spark, tmp_path, transactions
):
    accounts_by_day = defaultdict(list)
    for created_at, account_id in collect_sorted_rows(
        transactions.dropna(subset="created_at"), "created_at", "account_id"
    ):
        accounts_by_day[created_at.date()].append(account_id)

    def count_active_accounts(day, window_days):
        return len(
            set().union(
                *(
                    accounts_by_day.get(day - timedelta(offset), ())
                    for offset in range(window_days)
                )
            )
        )

    sketches = ActivitySketches(spark, tmp_path)
    sketches.load(transactions.where("created_at < '2025-04-12'"))
    sketches.load(transactions.where("created_at >= '2025-04-10'"))
    assert collect_sorted_rows(sketches.active_accounts()) == [
        (
            day,
            len(accounts_by_day[day]),
            *(approx_count(count_active_accounts(day, days)) for days in (1, 7, 30)),
        )
        for day in accounts_by_day
    ]


def test_quantiles_are_observed_amounts_within_rank_tolerance(transactions):
    amounts_by_group = defaultdict(list)
    for amount, created_at, txn_type in collect_sorted_rows(
        transactions, "amount", "created_at", "txn_type"
    ):
        amounts_by_group[
            created_at and created_at.date() - timedelta(created_at.weekday()), txn_type
        ].append(amount)

    quantile_rows = collect_sorted_rows(estimate_amount_quantiles(transactions))
    assert len(quantile_rows) == len(amounts_by_group)
    for week, txn_type, count, min_amount, *estimates, max_amount in quantile_rows:
        amounts = amounts_by_group[week, txn_type]
        tolerance = count / 1000 + 1
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision_for_max_amount(spark):
    max_amount = Decimal("9999999999999999.99")
    quantiles_df = estimate_amount_quantiles(
        make_source_df(spark, "bank_transactions", [{"amount": max_amount}])
    )
    assert collect_sorted_rows(quantiles_df, "p50") == [(max_amount,)]


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, awkward_bank):
    high_cardinality_df = spark.range(400_000).selectExpr(
        "'crowded' AS topic",
        "CAST(if(id % 4 = 0, -floor(sqrt(id / 4)), id) AS string) AS msg_key",
    )
    messages_df = high_cardinality_df.union(
        Sources(spark, awkward_bank).messages().select("topic", "msg_key")
    )
    key_counts = Counter(collect_sorted_rows(messages_df.dropna()))
    topic_totals = Counter(topic for topic, _ in key_counts.elements())

    hot_keys = {
        (topic, key): stats
        for topic, key, *stats in collect_sorted_rows(find_hot_keys(messages_df))
    }
    required_keys = {
        key
        for key, count in key_counts.items()
        if count >= max(10, topic_totals[key[0]] / 1000)
    }
    assert len(required_keys) > 100 and required_keys <= set(hot_keys)
    for key, (estimate, total) in hot_keys.items():
        assert total == topic_totals[key[0]]
        assert (
            key_counts[key] >= max(5, total / 2000)
            and abs(estimate - key_counts[key]) <= total / 2000
        )


@pytest.mark.parametrize("bank", ["awkward_bank", "larger_bank"])
def test_borrower_estimates_approximate_exact_counts_at_each_level(
    request, spark, bank
):
    data_dir = request.getfixturevalue(bank)
    borrowers_by_group = defaultdict(set)
    for row in run_sql(get_sql_definition("placed_borrowers"), data_dir).to_pylist():
        borrower_id, quarter, *hierarchy_path = row.values()
        for level in (1, 2, 3, 4):
            borrowers_by_group[
                quarter, level, *hierarchy_path[:level], *[None] * (4 - level)
            ].add(borrower_id)

    estimates = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(
            estimate_borrowers_by_level(Sources(spark, data_dir))
        )
    }
    assert estimates == {
        group: approx_count(len(borrower_ids))
        for group, borrower_ids in borrowers_by_group.items()
    }
