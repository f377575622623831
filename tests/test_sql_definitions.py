"""Check that each query matches its reference SQL definition on sample and edge-case data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from counthouse.registry import discover_queries
from counthouse.sql_definitions import definitions, get_sql_definition
from tests.builders import SKEW_SETTINGS
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions()]

# ID order is nondeterministic among rows of the same operation; test_lending checks the numbering.
QUERIES_WITH_ARBITRARY_IDS = (
    "credit_ops_recent",
    "credit_ops_enriched",
    "borrower_detail_load",
)


def compare(spark: SparkSession, name: str, data_dir: str) -> int:
    ignored_columns = ["id"] if name in QUERIES_WITH_ARBITRARY_IDS else []
    return assert_matches_sql(
        QUERIES[name](spark, data_dir),
        get_sql_definition(name),
        data_dir,
        ignored_columns,
    )


def compare_selected_queries(
    request, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the SQL comparison for each selected test and return the futures by query name.

    Batch queries run concurrently because small queries leave most cores idle.
    Streaming queries run one at a time.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare, spark, name, data_dir
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, sample_bank) -> dict[str, Future]:
    return compare_selected_queries(request, spark, sample_bank)


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_bank) -> dict[str, Future]:
    session = spark.newSession()
    for name, value in SKEW_SETTINGS.items():
        session.conf.set(name, value)
    return compare_selected_queries(request, session, awkward_bank)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(sample_comparisons, name):
    assert sample_comparisons[name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data_with_hot_keys(awkward_comparisons, name):
    assert awkward_comparisons[name].result() > 0
