"""Delinquency reports that track loan transitions into and out of arrears.

These reports start from one row per loan and month-end, so the size of each per-loan window
partition is bounded by the number of months in the history.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    map_from_arrays,
    max_by,
    sequence,
    transform,
    trunc,
    when,
    zip_with,
)

from counthouse.functions.columns import holds
from counthouse.functions.dates import (
    calendar_months_between,
    is_month_end,
    month_end_after,
)
from counthouse.functions.money import coalesce_zero, percentage, safe_divide, sum_money
from counthouse.plans.lending.loans import (
    AGREEMENT,
    DELINQUENT,
    LITIGATION,
    is_bad,
    latest_month_end,
    filter_month_end_records,
    get_latest_loan_records,
)

STATES = ("regular", "delinquent", "litigation", "agreement", "gone")


def _loan_history_window() -> WindowSpec:
    return Window.partitionBy("num_operacao").orderBy("dt_processamento")


def compute_monthly_transitions(loans: DataFrame) -> DataFrame:
    """Return the latest record per loan and month-end, with its `from_state` and next month's `to_state`.

    `to_state` is `gone` if the loan has no record next month, and null on the last month-end in the history.
    """
    status = col("c_situacao")
    state = (
        when(status == DELINQUENT, "delinquent")
        .when(status == LITIGATION, "litigation")
        .when(status == AGREEMENT, "agreement")
        .otherwise("regular")
    )
    has_next_month = lead("dt_processamento").over(
        _loan_history_window()
    ) == month_end_after("dt_processamento", 1)
    is_before_last_month = col("dt_processamento") < latest_month_end(loans)
    return (
        get_latest_loan_records(
            filter_month_end_records(loans), ["c_produto", "c_situacao", "vl_devedor"]
        )
        .withColumn("from_state", state)
        .withColumn(
            "to_state",
            when(has_next_month, lead("from_state").over(_loan_history_window())),
        )
        .withColumn(
            "to_state", coalesce("to_state", when(is_before_last_month, "gone"))
        )
    )


def compute_roll_rates(loans: DataFrame) -> DataFrame:
    """Compute the loan count and roll rate for each state transition per month-end."""
    from_state_total = F.sum("loans").over(
        Window.partitionBy("dt_processamento", "from_state")
    )
    return (
        compute_monthly_transitions(loans)
        .where(isnotnull("to_state"))
        .groupBy("dt_processamento", "from_state", "to_state")
        .agg(F.count("*").alias("loans"), sum_money("vl_devedor").alias("owed"))
        .withColumn("roll_rate", safe_divide("loans", from_state_total))
    )


def find_delinquency_spells(loans: DataFrame) -> DataFrame:
    """Return each run of consecutive month-ends on which a loan was delinquent or in litigation, with its outcome."""
    is_consecutive = lag("dt_processamento").over(
        _loan_history_window()
    ) == month_end_after("dt_processamento", -1)
    exit_state = max_by("to_state", "dt_processamento")
    outcome = (
        when(isnull(exit_state), "open")
        .when(exit_state == "regular", "cured")
        .otherwise(exit_state)
    )
    return (
        compute_monthly_transitions(loans)
        .where(is_bad())
        .withColumn("starts_spell", ~holds(is_consecutive))
        .withColumn(
            "spell_no",
            count_if("starts_spell").over(_loan_history_window()).cast("int"),
        )
        .groupBy("num_operacao", "spell_no")
        .agg(
            F.min("dt_processamento").alias("first_date"),
            F.max("dt_processamento").alias("last_date"),
            F.count("*").cast("int").alias("month_count"),
            F.max("vl_devedor").alias("peak_owed"),
            bool_or(col("c_situacao") == LITIGATION).alias("reached_litigation"),
            outcome.alias("outcome"),
        )
        .select(
            "num_operacao",
            "first_date",
            "last_date",
            "spell_no",
            "month_count",
            "peak_owed",
            "reached_litigation",
            "outcome",
        )
    )


def compute_vintage_curves(loans: DataFrame) -> DataFrame:
    """Compute the cumulative bad rate at each month-end, by origination month."""
    month_ends = loans.where(is_month_end("dt_processamento")).agg(
        collect_set("dt_processamento")
    )
    cohorts = (
        loans.where(isnotnull("num_operacao"))
        .groupBy("num_operacao")
        .agg(
            trunc(F.min("dt_abertura"), "month").alias("vintage"),
            last_day(F.min(when(is_bad(), col("dt_processamento")))).alias("bad_by"),
        )
        .groupBy("vintage", "bad_by")
        .count()
    )
    bad_loan_count = when(col("bad_by") <= col("dt_processamento"), col("count"))
    return (
        cohorts.withColumn("month_ends", month_ends.scalar())
        .withColumn("dt_processamento", explode("month_ends"))
        .where("dt_processamento >= vintage")
        .groupBy("vintage", "dt_processamento")
        .agg(
            calendar_months_between("vintage", "dt_processamento").alias(
                "months_on_book"
            ),
            F.sum("count").alias("loans"),
            coalesce_zero(F.sum(bad_loan_count)).alias("bad_loans"),
        )
        .withColumn("bad_pct", percentage("bad_loans", "loans"))
    )


def project_loan_states(loans: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Project expected loan counts per product and state over the coming months using a Markov chain.

    The history is aggregated to one row per product, holding its current state counts and its
    transition count matrix. The chain is then evaluated cheaply within that row.
    """

    def count_transitions(origin: str, target: str | None) -> Column:
        matches_transition = (col("from_state") == origin) & col("to_state").eqNullSafe(
            target
        )
        return F.sum(when(matches_transition, col("count")).otherwise(0.0))

    products = (
        compute_monthly_transitions(loans)
        .groupBy("c_produto", "from_state", "to_state")
        .count()
        .groupBy("c_produto")
        .agg(
            array(*(count_transitions(state, None) for state in STATES)).alias(
                "present"
            ),
            array(
                *(
                    array(*(count_transitions(origin, target) for target in STATES))
                    for origin in STATES
                )
            ).alias("moves"),
        )
        .where(array_max("present") > 0)
        .withColumn("rates", transform("moves", _to_transition_rates))
    )
    expected_counts = aggregate(
        sequence(lit(1), "months_ahead"),
        "present",
        lambda state_counts, _: _apply_markov_step(state_counts),
    )
    return products.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(horizon_months)))
    ).select(
        "c_produto",
        "months_ahead",
        explode(map_from_arrays(lit(list(STATES)), expected_counts)).alias(
            "loan_state", "expected_loans"
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _to_transition_rates(moves: Column, origin: Column) -> Column:
    """Normalize a state's transition counts to probabilities. A state with no observed transitions is absorbing."""
    return transform(
        moves,
        lambda count, target: coalesce(
            safe_divide(count, _array_sum(moves)), (target == origin).cast("double")
        ),
    )


def _apply_markov_step(state_counts: Column) -> Column:
    def compute_next_count(_: Column, target: Column) -> Column:
        return _array_sum(
            zip_with(
                state_counts, "rates", lambda count, rates: count * get(rates, target)
            )
        )

    return transform(state_counts, compute_next_count)
