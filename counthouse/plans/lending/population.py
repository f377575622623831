"""Loan population for the borrower-profile indicator.

A loan that goes bad within six months of origination suggests a poor credit assessment. The
population therefore consists of recently opened loans, excluding those that involve no such
assessment. Every step is keyed by reporting date, so multiple dates are processed in one pass. Lookup
tables are joined as delivered: a missing key drops a loan and a duplicate key duplicates it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from counthouse.functions.columns import holds
from counthouse.functions.dates import ReportingDates, is_reporting_date
from counthouse.functions.money import sum_money
from counthouse.operators.ordered import OrderedGroups
from counthouse.operators.skew import broadcast_if_small, join_lookup
from counthouse.plans.lending.installments import get_last_installments
from counthouse.plans.lending.loans import AGREEMENT
from counthouse.plans.lending.preapprovals import with_latest_preapproval
from counthouse.plans.organisation import LABELLED_PATH_COLUMNS, get_labelled_branches
from counthouse.sources.catalog import Sources

BORROWER_PROFILE_INDICATOR = 2
RECENT_DAYS = 180

# Product codes for immediate consumer credit, and product and subfamily codes for restructured loans.
IMMEDIATE_CREDIT_PRODUCTS = (1402, 10016)
RESTRUCTURED_PRODUCTS = (1249, 1403, 1808, 1809, 1873, 1874)
RESTRUCTURED_SUBFAMILIES = (28, 40, 51, 52, 53)

PARTY_COLUMNS = ("c_nuc", "c_nic", "num_operacao", "num_operacao_ant")
LOAN_TERM_COLUMNS = (
    "vl_emprestimo",
    "vl_devedor",
    "dt_ini_incump",
    "vl_total_util",
    "num_total_prest",
    "num_ult_prest",
    "dt_ult_prest",
    "prazo_carencia",
    "prazo_amortiz",
    "dt_abertura",
    "dt_vencimento",
    "c_period_cobr_utiliz",
    "dt_carregamento",
    "dt_prim_utilizacao",
    "dt_prox_prest",
    "fl_pre_aprov_cred_imediato",
    "vl_pre_aprov_cred_imediato",
    "id",
)


def _is_recent() -> Column:
    """Match loans opened within `RECENT_DAYS`, including those booked before their opening date."""
    return col("dt_abertura") >= date_sub("dt_processamento", RECENT_DAYS)


def _load_product_history(sources: Sources) -> DataFrame:
    return sources.lookup("l_produto_histo").withColumnRenamed(
        "dt_referencia", "dt_processamento"
    )


def _get_non_restructured_products(sources: Sources) -> DataFrame:
    products = _load_product_history(sources).where(
        ~col("c_subfammis").isin(*RESTRUCTURED_SUBFAMILIES)
    )
    return products.select("c_produto", "dt_processamento")


def get_recent_loans(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Return recently opened loans with branch and labels, excluding agreements and immediate credit."""
    date_filter = is_reporting_date("dt_processamento", dates)
    return (
        sources.loans()
        .where(date_filter & _is_recent() & (col("c_situacao") != AGREEMENT))
        .where(~col("c_produto").isin(*IMMEDIATE_CREDIT_PRODUCTS))
        .join(sources.unit_branches().where(date_filter), ["c_nuc", "dt_processamento"])
        .join(
            _load_product_history(sources).drop("c_subfammis"),
            ["c_produto", "dt_processamento"],
        )
        .join(sources.lookup("l_situacao"), "c_situacao")
    )


def get_numbered_recent_loans(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Return recent loans with a consecutive `id` per date, ordered by operation, and enrichment placeholders."""
    recent_loans = get_recent_loans(sources, dates)
    # Break ties with a row hash so that ids are deterministic across reruns.
    order_by = [asc_nulls_last("num_operacao"), xxhash64(*recent_loans.columns)]
    numbered = OrderedGroups.of_few(
        recent_loans, ["dt_processamento"], order_by
    ).with_row_number("id")
    defaults = {
        "num_ult_prest": lit(0),
        "fl_pre_aprov_cred_imediato": lit(0).cast("smallint"),
        "vl_pre_aprov_cred_imediato": lit(None).cast("decimal(13,2)"),
    }
    labels = ("d_produto", "c_produto", "d_situacao", "c_situacao", "dt_processamento")
    return (
        numbered.to_frame()
        .withColumns(defaults)
        .select(*labels, *PARTY_COLUMNS, "c_orgao_resp", *LOAN_TERM_COLUMNS)
    )


def exclude_restructured(loans: DataFrame, sources: Sources) -> DataFrame:
    """Filter out restructured loans, which are existing debts with a new opening date."""
    filtered_loans = loans.where(~col("c_produto").isin(*RESTRUCTURED_PRODUCTS))
    products = _get_non_restructured_products(sources)
    return filtered_loans.join(products, ["c_produto", "dt_processamento"]).select(
        *loans.columns
    )


def enrich_recent_loans(recent_loans: DataFrame, sources: Sources) -> DataFrame:
    """Add the last installment and pre-approval date to numbered recent loans, excluding restructurings."""
    history = sources.global_loans().join(
        recent_loans.select("num_operacao"), "num_operacao", "left_semi"
    )
    installments = get_last_installments(history, sources.lookup("t_dia")).select(
        "num_operacao", col("num_ult_prest").alias("counted")
    )
    loans = exclude_restructured(_with_preapproval_date(recent_loans, sources), sources)
    return (
        join_lookup(loans, installments, "num_operacao", "left")
        .withColumn("num_ult_prest", coalesce("counted", "num_ult_prest"))
        .select(*recent_loans.columns, "dt_pre_aprov_cred_imediato")
    )


def _with_preapproval_date(loans: DataFrame, sources: Sources) -> DataFrame:
    """Add the pre-approval date, only for loans flagged as pre-approved. No source sets the flag yet."""
    join_keys = ["c_nic", "dt_abertura", "fl_pre_aprov_cred_imediato"]
    flagged = (
        loans.where("fl_pre_aprov_cred_imediato <> 0").select(*join_keys).distinct()
    )
    if flagged.isEmpty():
        return loans.withColumn("dt_pre_aprov_cred_imediato", lit(None).cast("date"))
    enriched = with_latest_preapproval(flagged, sources.preapprovals())
    preapproval_dates = enriched.select(
        *join_keys, col("dt_pre_aprov").alias("dt_pre_aprov_cred_imediato")
    )
    return join_lookup(loans, preapproval_dates, join_keys, "left")


def with_hierarchy(loans: DataFrame, sources: Sources) -> DataFrame:
    """Add the branch's organisational hierarchy, the quarter and the indicator code."""
    quarters = sources.lookup("l_dia").selectExpr(
        "c_dia AS dt_processamento", "c_trim AS c_periodo"
    )
    return (
        loans.join(broadcast_if_small(get_labelled_branches(sources)), "c_orgao_resp")
        .join(quarters, "dt_processamento")
        .withColumn("c_indicador", lit(BORROWER_PROFILE_INDICATOR))
    )


def build_detail_fact(sources: Sources, dates: ReportingDates) -> DataFrame:
    """Build the detail fact table rows for the given reporting dates."""
    return with_hierarchy(
        enrich_recent_loans(get_numbered_recent_loans(sources, dates), sources), sources
    ).select(
        "c_periodo",
        "dt_processamento",
        *LABELLED_PATH_COLUMNS,
        "c_indicador",
        "c_produto",
        "d_produto",
        "c_situacao",
        "d_situacao",
        *PARTY_COLUMNS,
        *LOAN_TERM_COLUMNS,
        "dt_pre_aprov_cred_imediato",
    )


def build_exclusion_funnel(sources: Sources) -> DataFrame:
    """Compute the row count and outstanding balance excluded by each rule or missing lookup, per date.

    Each row is counted exactly once, under the first rule it fails, so the outcomes for a date
    reconcile with its input.
    """
    eligible_statuses = sources.lookup("l_situacao").where(
        col("c_situacao") != AGREEMENT
    )
    mapped_branches = (
        get_labelled_branches(sources)
        .selectExpr("c_orgao_resp", "true AS is_placed")
        .distinct()
    )
    units = (
        sources.unit_branches()
        .join(broadcast_if_small(mapped_branches), "c_orgao_resp", "left")
        .groupBy("c_nuc", "dt_processamento")
        .agg((count("is_placed") > 0).alias("has_hierarchy"))
    )
    loans = (
        sources.loans()
        .where(isnotnull("dt_processamento"))
        .transform(
            _flag_matching_keys,
            eligible_statuses.select("c_situacao"),
            "situation_counts",
        )
        .transform(
            _flag_matching_keys,
            _get_non_restructured_products(sources),
            "subfamily_counts",
        )
        .transform(join_lookup, units, ["c_nuc", "dt_processamento"], "left")
    )
    is_eligible_product = ~col("c_produto").isin(
        *IMMEDIATE_CREDIT_PRODUCTS, *RESTRUCTURED_PRODUCTS
    )
    outcome = (
        when(~holds(_is_recent()), "not_recent")
        .when(isnull("situation_counts"), "situation")
        .when(~holds(is_eligible_product), "product")
        .when(isnull("subfamily_counts"), "subfamily")
        .when(isnull("has_hierarchy"), "no_unit")
        .when(~col("has_hierarchy"), "no_hierarchy")
        .otherwise("kept")
    )
    return loans.groupBy("dt_processamento", outcome.alias("outcome")).agg(
        count("*").alias("loan_rows"), sum_money("vl_devedor").alias("owed")
    )


def _flag_matching_keys(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a `flag` column that is true for rows with a match in `keys` and null otherwise."""
    return join_lookup(
        rows, keys.distinct().withColumn(flag, lit(True)), keys.columns, "left"
    )
