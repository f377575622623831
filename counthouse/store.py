"""Access to all job outputs and state under one root folder."""

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans.lending.indicator import BorrowerIndicator
from counthouse.plans.lending.risk_return import RiskReturnMart
from counthouse.plans.profitability.fact import ProfitabilityFact
from counthouse.plans.warehouse import staging
from counthouse.plans.warehouse.erasure import Erasure
from counthouse.plans.warehouse.platform import Platform
from counthouse.plans.warehouse.summary import TransactionSummary
from counthouse.session import configure_session
from counthouse.sources.stored_table import StoredTable


class Store:
    """Groups the core platform, the marts built from it and the sources, and the streaming job folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root
        self.platform = Platform(spark, root)
        self.indicator = BorrowerIndicator(spark, f"{root}/indicator")
        self.profitability = ProfitabilityFact(spark, f"{root}/profitability")
        self.risk_return = RiskReturnMart(spark, f"{root}/risk_return")
        self.summary = TransactionSummary(self.platform.warehouse)
        self.erasure = Erasure(self.platform.raw, self.platform.warehouse)

    def stream_folder(self, job_name: str) -> str:
        return f"{self.root}/streams/{job_name}"

    def create_views(self) -> None:
        """Register each existing table as a Spark SQL temp view pinned to its current version."""
        warehouse = self.platform.warehouse
        tables = self._plain_tables()
        views: dict[str, DataFrame] = {
            name: table.read() for name, table in tables.items() if table.exists()
        }
        views |= {
            name: warehouse.read(name)
            for name, mart in warehouse.marts.items()
            if mart.exists()
        }
        if "raw_records" in views:
            staging.stage_all(views["raw_records"])
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def tables(self) -> list[StoredTable]:
        """Return all tables written by the batch jobs and the raw load."""
        warehouse = self.platform.warehouse
        internal_tables = (
            self.platform.landing.compacted,
            warehouse.owners.table,
            self.summary.accounts.table,
        )
        return [
            *self._plain_tables().values(),
            *warehouse.marts.values(),
            *internal_tables,
        ]

    def _plain_tables(self) -> dict[str, StoredTable]:
        return {
            "raw_records": self.platform.raw.records,
            "corrupt_files": self.platform.raw.corrupt,
            **{
                f"{name}_snapshot": table
                for name, table in self.platform.warehouse.snapshots.items()
            },
            "transaction_summary": self.summary.table,
            "erasure_log": self.erasure.log,
            "borrower_detail": self.indicator.detail,
            "borrower_monthly": self.indicator.monthly,
            "borrower_quarterly": self.indicator.quarterly,
            "profitability": self.profitability.table,
            "loan_risk_return": self.risk_return.table,
        }
