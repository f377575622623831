"""Check physical plan properties that matter at scale but do not show up in results on small datasets."""

import re

import pytest

from counthouse.registry import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_bank, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, sample_bank).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("active_margin", "EqualTo(dt_referencia,2025-05-31)"),
        ("active_margin", "EqualTo(dt_processamento,2025-03-31)"),
        ("rwa_current", "EqualTo(dt_processamento,2025-05-31)"),
        ("stg_accounts", "EqualTo(topic,banking_server.public.accounts)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    assert any(
        condition in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("approx_hot_keys", "msg_value"),
        ("delinquency_spells", "dt_vencimento"),
        ("passive_margin", "nome_nuc"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, column):
    read_schemas = re.findall(r"ReadSchema: .*", plan_of(name))
    assert read_schemas and not any(column in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name", ["stg_transactions", "daily_deposit_book", "dq_required_fields"]
)
def test_each_message_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize("name", ["stg_accounts", "arrears_aging"])
def test_deduplication_applies_partial_window_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "active_margin",
        "client_profitability_ranking",
        "credit_ops_recent",
        "duplicate_customers",
        "vintage_curves",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search(r"CartesianProduct|NestedLoop|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )
