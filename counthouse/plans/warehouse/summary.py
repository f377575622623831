"""Daily summary of the transaction fact table for dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, to_date

from counthouse.functions.columns import is_distinct_from
from counthouse.functions.dates import to_utc
from counthouse.functions.money import MONEY_TOTAL, sum_money
from counthouse.operators.skew import filter_by_keys
from counthouse.plans.warehouse.daily import FACT, Warehouse
from counthouse.plans.warehouse.increments import WatchedAccounts, last_run
from counthouse.plans.warehouse.staging import ACCOUNTS
from counthouse.sources.stored_table import StoredTable
from counthouse.workspace import materialize, short_lived_work

DATE_COLUMN = "transaction_date"
ACCOUNT_COLUMNS = ("account_type", "currency")
GROUP_COLUMNS = (DATE_COLUMN, *ACCOUNT_COLUMNS, "transaction_type", "status")


class TransactionSummary:
    """Transaction, customer and amount totals by date, account type, currency, transaction type and status.

    A transaction is grouped by its latest state and its account's current type and currency, so
    late-arriving records and account changes can move it between groups. Each run recomputes only
    the affected dates.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = StoredTable(
            warehouse.spark, f"{warehouse.path}/transaction_summary"
        )
        self.accounts = WatchedAccounts(
            warehouse.spark, f"{warehouse.path}/summary_accounts", ACCOUNT_COLUMNS
        )

    @short_lived_work()
    def run(self, raw: DataFrame, run_time: datetime) -> None:
        """Merge records that arrived before `run_time` into the fact table, then refresh the summary in one write."""
        run_time = to_utc(run_time)
        previous_run = last_run(self.table)
        if previous_run and run_time <= previous_run:
            return
        accounts = materialize(ACCOUNTS.latest(raw.where(col("arrived_at") < run_time)))
        self.warehouse.merge_fact(raw, run_time, accounts)
        fact = (
            self.warehouse.marts[FACT]
            .read()
            .withColumn(DATE_COLUMN, to_date("transaction_time"))
        )
        self.accounts.update(self.warehouse.owners.read(), accounts, run_time)

        if previous_run:
            existing = self.table.read()
            stale_dates = materialize(self._affected_days(fact, previous_run))
            unaffected = existing.join(
                stale_dates,
                existing[DATE_COLUMN].eqNullSafe(stale_dates[DATE_COLUMN]),
                "left_anti",
            )
            summary = unaffected.unionByName(
                self._summarise(filter_by_keys(fact, stale_dates, DATE_COLUMN))
            )
        else:
            summary = self._summarise(fact)
        self.table.overwrite(summary, {"run_time": run_time.isoformat()})

    def read(self) -> DataFrame:
        return self.table.read()

    def _affected_days(self, fact: DataFrame, previous_run: datetime) -> DataFrame:
        """Return dates with newly merged rows, changed accounts or a row count that differs from the summary.

        Comparing counts catches dates that have lost rows.
        """
        changed = self.accounts.changed_after(previous_run).withColumn(
            "has_changed", lit(True)
        )
        is_affected = bool_or(
            (col("merged_at") > previous_run) | col("has_changed")
        ).alias("is_affected")
        new_counts = (
            fact.join(changed, "account_id", "left")
            .groupBy(DATE_COLUMN)
            .agg(count("*").alias("now"), is_affected)
        )
        old_counts = self.table.read().select(
            DATE_COLUMN, col("transaction_count").alias("before")
        )
        return (
            new_counts.unionByName(old_counts, allowMissingColumns=True)
            .groupBy(DATE_COLUMN)
            .agg(
                (
                    bool_or("is_affected")
                    | is_distinct_from(F.sum("now"), F.sum("before"))
                ).alias("is_affected")
            )
            .where("is_affected")
            .select(DATE_COLUMN)
        )

    def _summarise(self, fact: DataFrame) -> DataFrame:
        return (
            fact.join(self.accounts.read(), "account_id", "left")
            .groupBy(*GROUP_COLUMNS)
            .agg(
                count("*").alias("transaction_count"),
                count_distinct("customer_id").alias("customer_count"),
                sum_money(col("amount").cast(MONEY_TOTAL)).alias("total_amount"),
            )
        )
