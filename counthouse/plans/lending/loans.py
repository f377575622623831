"""Status codes and deduplication rules for the loan history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, isnotnull

from counthouse.functions.columns import holds
from counthouse.functions.dates import is_month_end
from counthouse.operators.latest import first_per_key
from counthouse.sources.schemas import LOAN_SCHEMA

# Loan status codes (c_situacao).
IN_ORDER = 1
GRACE_PERIOD = 2
DELINQUENT = 11
AGREEMENT = 15
LITIGATION = 16

LOAN_KEY = ("num_operacao", "dt_processamento")
TIE_BREAKERS = tuple(
    name for name in LOAN_SCHEMA if name not in (*LOAN_KEY, "dt_carregamento")
)


def is_bad() -> Column:
    """Return whether the loan is delinquent or in litigation."""
    return holds(col("c_situacao").isin(DELINQUENT, LITIGATION))


def filter_month_end_records(loans: DataFrame) -> DataFrame:
    """Return month-end records with a non-null loan number."""
    return loans.where(isnotnull("num_operacao") & is_month_end("dt_processamento"))


def latest_month_end(loans: DataFrame) -> Column:
    """Return the latest month-end in the history as a scalar subquery."""
    return filter_month_end_records(loans).agg(F.max("dt_processamento")).scalar()


def get_latest_loan_records(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one record per loan and reporting date, returning the key and `columns`.

    Corrections and joint loans produce duplicate keys. The most recently loaded record is kept, with
    ties broken by the remaining columns in schema order, ascending; nulls sort last. Columns after
    the last requested one cannot affect the result, so they are not read.
    """
    last_column_index = max(TIE_BREAKERS.index(name) for name in columns)
    sort_order = [desc_nulls_last("dt_carregamento")]
    sort_order += [
        asc_nulls_last(name) for name in TIE_BREAKERS[: last_column_index + 1]
    ]
    valid_loans = loans.where(
        "num_operacao IS NOT NULL AND dt_processamento IS NOT NULL"
    )
    return first_per_key(valid_loans, LOAN_KEY, sort_order).select(*LOAN_KEY, *columns)
