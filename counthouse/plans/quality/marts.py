"""Column-level data quality tests for the warehouse marts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from counthouse.functions.transactions import DEPOSIT, WITHDRAWAL
from counthouse.operators.checks import (
    AcceptedValues,
    ColumnTest,
    NotNull,
    run_column_tests,
)
from counthouse.operators.union import union_all
from counthouse.plans.warehouse.daily import Warehouse
from counthouse.workspace import materialize

log = logging.getLogger(__name__)

DECLARED_TESTS: Mapping[str, Sequence[ColumnTest]] = {
    "dim_customers": [NotNull("customer_id")],
    "dim_accounts": [NotNull("account_id")],
    "fact_transactions": [
        NotNull("transaction_type"),
        # Transfers are not among the accepted values, so they are reported as failures.
        AcceptedValues("transaction_type", (DEPOSIT, WITHDRAWAL)),
    ],
}


@dataclass(frozen=True)
class ColumnTestResult:
    mart: str
    test: ColumnTest
    failing_rows: int

    @property
    def passed(self) -> bool:
        return self.failing_rows == 0

    def __str__(self) -> str:
        status = "pass" if self.passed else f"FAIL, {self.failing_rows} rows"
        return f"{self.test.name} on {self.mart}.{self.test.column}: {status}"


@dataclass(frozen=True)
class MartTestReport:
    """Results of all tests, with failing row counts per value."""

    outcomes: list[ColumnTestResult]
    failures: DataFrame

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.outcomes)


def check_marts(
    warehouse: Warehouse, tests: Mapping[str, Sequence[ColumnTest]] = DECLARED_TESTS
) -> MartTestReport:
    """Run all tests with one scan per mart, without stopping on failures."""
    failures = materialize(
        union_all(
            run_column_tests(warehouse.read(mart), mart_tests).select(
                lit(mart).alias("model"), "*"
            )
            for mart, mart_tests in tests.items()
        )
    )
    failures_by_test = failures.groupBy("model", "column_name", "test_name").agg(
        F.sum("failing_rows")
    )
    failure_counts = {
        tuple(test_key): row_count
        for *test_key, row_count in failures_by_test.collect()
    }
    results = [
        ColumnTestResult(
            mart, test, failure_counts.get((mart, test.column, test.name), 0)
        )
        for mart, mart_tests in tests.items()
        for test in mart_tests
    ]
    for result in results:
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return MartTestReport(results, failures)
