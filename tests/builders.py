"""Builders for small test tables and messages. All names, addresses and amounts are synthetic."""

import json
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from counthouse.plans.feed.decode import TOPIC_PREFIX
from counthouse.sources.catalog import STACKED_LOOKUPS_TABLE, TABLE_ALIASES
from counthouse.sources.schemas import LOOKUP_SCHEMAS, TABLE_SCHEMAS, Columns

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}
SOURCE_COLUMNS = {
    name: columns
    for name, columns in TABLE_SCHEMAS.items()
    if name not in TABLE_ALIASES
} | {
    STACKED_LOOKUPS_TABLE: {"list_name": "string"}
    | {
        name: data_type
        for columns in LOOKUP_SCHEMAS.values()
        for name, data_type in columns.items()
    }
}

# Force small inputs through the skewed-key code path, split across multiple partitions.
SKEW_SETTINGS = {
    "spark.counthouse.hotGroupRows": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(columns: Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling any columns missing from a row with null."""

    def cast_decimals(row: Mapping) -> dict:
        return {
            name: (
                Decimal(str(value))
                if value is not None and "decimal" in columns[name]
                else value
            )
            for name, value in row.items()
        }

    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist([cast_decimals(row) for row in rows], schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", schema))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(columns, records))


def make_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SOURCE_COLUMNS[table], rows))


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_bank(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SOURCE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_source_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add a Parquet part file to a source table's directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SOURCE_COLUMNS[table], rows),
        table_dir / f"part-{part_number}.parquet",
    )


def make_message(
    msg_id: int, table: str, value: str | None, arrived_at: str = "2025-04-01 12:00"
) -> dict:
    return {
        "msg_id": msg_id,
        "topic": TOPIC_PREFIX + table,
        "msg_ts": at(arrived_at),
        "msg_value": value,
    }


def change(lsn: int, table: str, arrived_at: str, op: str = "u", **row) -> dict:
    """Build a valid CDC message whose ID is its LSN and whose arrival and commit times are equal."""
    source = {"lsn": lsn, "ts_ms": int(at(arrived_at).timestamp() * 1000)}
    envelope = {"op": op, "source": source, "before" if op == "d" else "after": row}
    return make_message(lsn, table, json.dumps(envelope), arrived_at)
