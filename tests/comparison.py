"""Compares a query's result with what its SQL definition gives in DuckDB."""

import math
from collections.abc import Collection, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# The clock time of a run cannot be compared.
NONDETERMINISTIC_COLUMNS = ("load_timestamp",)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: Path | str, ignoring: Collection[str] = ()
) -> int:
    """Check names, types and rows, in any order, and return the number of rows."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    compared = [
        name
        for name in actual.column_names
        if name not in (*NONDETERMINISTIC_COLUMNS, *ignoring)
    ]
    assert_same_rows(_rows(actual.select(compared)), _rows(expected.select(compared)))
    return actual.num_rows


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Equal as multisets, with floats allowed to differ by the order of their summation."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _rows(table: pa.Table) -> list[tuple]:
    def in_utc(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [tuple(map(in_utc, row.values())) for row in table.to_pylist()]


def _sort_key(row: tuple) -> tuple:
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
