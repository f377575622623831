"""Duplicate detection on long names and email local parts, which are much larger in memory than on disk."""

import pytest
from pyspark.sql import DataFrame

from counthouse.plans.retail.duplicates import (
    find_duplicate_groups,
    find_duplicate_pairs,
)
from tests.builders import collect_sorted_rows

NUM_CUSTOMERS = 6000


@pytest.fixture
def registered_twice(spark, set_conf) -> DataFrame:
    """Build customers where the names of IDs 2n and 2n + 1 differ by one character.

    The names fit within the broadcast size limit, but their match patterns do not.
    """
    set_conf("spark.sql.maxBroadcastTableSize", "100m")
    # Names and email addresses are synthetic.
    return spark.range(NUM_CUSTOMERS).selectExpr(
        "id",
        "'Ana' AS first_name",
        "concat(sha2(string(id div 2), 384), id % 2) AS last_name",
        "concat(id, '@bank.example') AS email",
    )


def test_finds_duplicate_groups_without_broadcasting_name_patterns(registered_twice):
    assert collect_sorted_rows(find_duplicate_groups(registered_twice)) == [
        (n, n - n % 2, 2) for n in range(NUM_CUSTOMERS)
    ]


def test_finds_duplicate_pairs_without_broadcasting_name_patterns(registered_twice):
    assert collect_sorted_rows(find_duplicate_pairs(registered_twice)) == [
        (n, n + 1, False, True) for n in range(0, NUM_CUSTOMERS, 2)
    ]


def test_finds_duplicate_pairs_without_broadcasting_email_local_parts(spark, set_conf):
    set_conf("spark.sql.maxBroadcastTableSize", "100m")
    # 120 MB of synthetic email local parts that compress 20:1. Only the first and last are duplicates.
    customers_df = spark.range(30_001).selectExpr(
        "id",
        "string(id) AS first_name",
        "'Sá' AS last_name",
        "concat(repeat('a', 4000), id % 30000, '@', id, '.example') AS email",
    )
    assert collect_sorted_rows(find_duplicate_pairs(customers_df)) == [
        (0, 30_000, True, False)
    ]
