"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether the values differ, using a null-safe comparison."""
    return ~as_column(left).eqNullSafe(as_column(right))


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last."""
    fields = [
        field for name in names for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    return struct(*fields)


def align_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `schema`, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
