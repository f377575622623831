"""Data quality checks. Each returns its failures, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from counthouse.operators.skew import join_lookup


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that occur more than once, with `row_count` and any extra aggregates."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts.where("row_count > 1")


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose foreign key has no matching parent. Null foreign keys pass."""
    parent_keys = parents.select(col(parent_key).alias(foreign_key)).distinct()
    return join_lookup(
        children.where(isnotnull(foreign_key)), parent_keys, foreign_key, "left_anti"
    )


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_column: str
) -> DataFrame:
    """Return each row once per rule it violates, in one scan. As with SQL CHECK, a null result passes."""
    violated_rules = array(*(when(~rule, name) for name, rule in rules.items()))
    return df.withColumn(rule_column, explode(violated_rules)).where(
        isnotnull(rule_column)
    )


@dataclass(frozen=True)
class NotNull:
    """Check that the column contains no nulls."""

    column: str
    name = "not_null"

    def fails(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every value in the column exactly matches one of `values`. Nulls are ignored."""

    column: str
    values: Sequence[str]
    name = "accepted_values"

    def fails(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(list(self.values))


type ColumnTest = NotNull | AcceptedValues


def run_column_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Run all tests in one scan and count the failing rows per column, test and value."""
    test_results = [
        struct(
            test.fails().alias("failed"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            col(test.column).cast("string").alias("failing_value"),
        )
        for test in tests
    ]
    return (
        df.select(inline(array(*test_results)))
        .where("failed")
        .groupBy("column_name", "test_name", "failing_value")
        .agg(count("*").alias("failing_rows"))
    )
