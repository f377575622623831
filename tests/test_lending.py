from datetime import date

import pytest
from pyspark.sql.functions import col

from counthouse import Sources
from counthouse.plans import REPORTING_DATE
from counthouse.plans.lending import population
from counthouse.plans.lending.indicator import BorrowerIndicator
from counthouse.plans.lending.installments import get_last_installments
from counthouse.plans.lending.loans import TIE_BREAKERS, get_latest_loan_records
from counthouse.plans.lending.preapprovals import get_loan_preapprovals
from counthouse.sql_definitions import get_sql_definition
from tests.builders import make_df, collect_sorted_rows, make_source_df
from tests.comparison import assert_matches_sql
from tests.failures import stopped_before_publishing


@pytest.mark.usefixtures("small_groups_are_hot")
def test_ids_are_sequential_in_operation_order_and_independent_of_other_dates(
    spark, awkward_bank
):
    sources = Sources(spark, awkward_bank)
    single_date_df = population.get_numbered_recent_loans(sources, [REPORTING_DATE])
    ids, operations = zip(
        *collect_sorted_rows(single_date_df, "id", "num_operacao"), strict=True
    )
    assert ids == tuple(range(1, len(ids) + 1))
    assert list(operations) == sorted(
        operations, key=lambda operation: (operation is None, operation)
    )

    all_dates_df = population.get_numbered_recent_loans(sources, dates=None)
    assert collect_sorted_rows(
        all_dates_df.where(col("dt_processamento") == REPORTING_DATE)
    ) == collect_sorted_rows(single_date_df)


def test_detail_fact_preserves_recent_loan_ids(spark, sample_bank):
    sources = Sources(spark, sample_bank)
    columns = ("id", "num_operacao", "c_nuc", "c_produto")
    recent_loans = collect_sorted_rows(
        population.get_numbered_recent_loans(sources, [REPORTING_DATE]), *columns
    )
    assert (
        set()
        < set(
            collect_sorted_rows(
                population.build_detail_fact(sources, [REPORTING_DATE]), *columns
            )
        )
        < set(recent_loans)
    )


def test_only_flagged_loans_are_enriched_with_preapproval_date(spark, sample_bank):
    sources = Sources(spark, sample_bank)
    flag_column = "fl_pre_aprov_cred_imediato"
    key_columns = ("num_operacao", "c_nic", "dt_abertura")
    preapproval_rows = collect_sorted_rows(
        get_loan_preapprovals(sources.loans(), sources.preapprovals()),
        *key_columns,
        "dt_pre_aprov"
    )
    preapproval_dates = {tuple(key): day for *key, day in preapproval_rows}

    recent_loans_df = population.get_numbered_recent_loans(
        sources, [REPORTING_DATE]
    ).withColumn(flag_column, col("id") % 2)
    enriched_rows = collect_sorted_rows(
        population.enrich_recent_loans(recent_loans_df, sources),
        *key_columns,
        flag_column,
        "dt_pre_aprov_cred_imediato"
    )
    assert all(
        day == (preapproval_dates[tuple(key)] if flagged else None)
        for *key, flagged, day in enriched_rows
    )
    assert any(day for *_, day in enriched_rows)


def test_latest_loan_records_are_independent_of_selected_columns(spark, awkward_bank):
    loans_df = Sources(spark, awkward_bank).loans()
    projected_df = get_latest_loan_records(loans_df, ["c_nuc"])
    assert collect_sorted_rows(projected_df) == collect_sorted_rows(
        get_latest_loan_records(loans_df, TIE_BREAKERS), *projected_df.columns
    )


def test_two_statuses_on_earlier_date_count_as_two_installments(spark):
    march = date(2025, 3, 31)
    april = date(2025, 4, 30)
    may = date(2025, 5, 31)
    history = [
        (march, 1),
        (april, 1),
        (april, 1),
        (april, 11),
        (date(2025, 5, 15), 1),
        (may, 1),
        (may, 11),
    ]
    loans = [
        {
            "num_operacao": "A",
            "dt_processamento": day,
            "c_situacao": status,
            "dt_ult_prest": april,
        }
        for day, status in history
    ]
    calendar_df = make_df(
        spark, "prox_fim_mes date", [(march,), (april,), (april,), (may,)]
    )
    installments_df = get_last_installments(
        make_source_df(spark, "operacoes_credito_cp_histo", loans), calendar_df
    )
    assert collect_sorted_rows(installments_df) == [("A", april, 3)]


def test_borrower_indicator_recovers_from_failure_at_each_stage(
    spark, tmp_path, awkward_bank
):
    sources = Sources(spark, awkward_bank)
    indicator = BorrowerIndicator(spark, tmp_path)
    for table in (indicator.detail, indicator.monthly, indicator.quarterly):
        with stopped_before_publishing(table):
            indicator.run(sources)
    indicator.run(sources)

    report_df = indicator.quarterly_report()
    assert_matches_sql(
        report_df, get_sql_definition("borrower_quarterly_indicator"), awkward_bank
    )
    sort_columns = (
        "c_periodo",
        "c_nivel",
        "c_rede",
        "c_regiao",
        "c_area",
        "c_orgao_resp",
    )
    assert [
        tuple(row[name] for name in sort_columns) for row in report_df.collect()
    ] == collect_sorted_rows(report_df, *sort_columns)
