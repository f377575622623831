"""Decode CDC messages in batch or streaming mode without failing on malformed input.

A message's *envelope* is its JSON object, or that object's `payload` if it is also an object.
Its *image* is the envelope's `after` (the row state after the change), if it has at least one field.
A *change* is a replayable message: it has a known op, a log sequence number (LSN) and an id.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    size,
    substring_index,
    try_multiply,
    try_parse_json,
    try_variant_get,
    when,
)

from counthouse.functions.json_fields import (
    micros_to_timestamp,
    members,
    parse_integer,
    read_field,
)
from counthouse.sources.schemas import OPERATIONAL_SCHEMAS

TOPIC_PREFIX = "banking_server.public."
TOPICS = tuple(TOPIC_PREFIX + table for table in OPERATIONAL_SCHEMAS)

# CDC operation codes.
INITIAL_READ = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"

# Randomly generated per process so that a message cannot spoof it.
END_MARKER = secrets.token_hex(8)

ENVELOPE_SCHEMA = """
    struct<
        op: string,
        before: struct<id: string>,
        after: variant,
        source: struct<lsn: string, ts_ms: string>
    >
"""


def decode(messages: DataFrame) -> DataFrame:
    """Add `is_readable`, `op`, `lsn`, `committed_at`, `deleted_id` and `image` to every message."""
    # The parser stops after the first JSON value. It only reaches the appended end marker
    # if the message is exactly one value with no trailing content.
    parsed_with_marker = try_parse_json(
        concat(lit("["), "msg_value", lit(f',"{END_MARKER}"]'))
    )
    envelope = when(
        try_variant_get("marked", "$[1]", "string") == END_MARKER,
        coalesce(
            try_variant_get("marked", "$[0].payload", ENVELOPE_SCHEMA),
            try_variant_get("marked", "$[0]", ENVELOPE_SCHEMA),
        ),
    )
    commit_millis = parse_integer(col("envelope.source.ts_ms"))
    return (
        messages.withColumn("marked", _prevent_inlining(parsed_with_marker))
        .withColumn("envelope", _prevent_inlining(envelope))
        .select(
            *messages.columns,
            isnotnull("envelope").alias("is_readable"),
            "envelope.op",
            parse_integer(col("envelope.source.lsn")).alias("lsn"),
            micros_to_timestamp(try_multiply(commit_millis, lit(1000))).alias(
                "committed_at"
            ),
            parse_integer(col("envelope.before.id")).alias("deleted_id"),
            when(size(members("envelope.after")) > 0, col("envelope.after")).alias(
                "image"
            ),
        )
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that depends on it."""
    return explode(array(expr))


def _decode_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return decode(
        messages.where(col("topic").isin(list(topics))).select(
            "msg_id",
            substring_index("topic", ".", -1).alias("table_name"),
            col("msg_ts").alias("arrived_at"),
            "msg_value",
        )
    )


def images(messages: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Return each after-image as a variant with all its fields, plus the table name from its topic."""
    decoded = _decode_topics(messages, topics).where(isnotnull("image"))
    return decoded.select(
        "table_name", "msg_id", "arrived_at", "lsn", "committed_at", "image"
    )


def decode_changes(messages: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Return all replayable changes with their row `id`. Deletes have a null image."""
    is_delete = col("op") == DELETE
    row_id = when(is_delete, col("deleted_id")).otherwise(image_id())
    return (
        _decode_topics(messages, topics)
        .where(col("op").isin(INITIAL_READ, INSERT, UPDATE, DELETE))
        .select(
            "table_name",
            "msg_id",
            "arrived_at",
            "lsn",
            "committed_at",
            "op",
            is_delete.alias("is_delete"),
            row_id.alias("id"),
            when(~is_delete, col("image")).alias("image"),
        )
        .where("lsn IS NOT NULL AND id IS NOT NULL")
    )


def decode_table_changes(messages: DataFrame, table: str) -> DataFrame:
    """Return one table's changes, with the after-image parsed into that table's columns."""
    fields = {
        name: image_field(table, name)
        for name in OPERATIONAL_SCHEMAS[table]
        if name != "id"
    }
    return (
        decode_changes(messages, [TOPIC_PREFIX + table])
        .withColumns(fields)
        .drop("table_name", "image")
    )


def image_id() -> Column:
    return read_field("image", "id", "bigint")


def image_field(table: str, name: str) -> Column:
    """Extract a field from the `image` column as the type declared in the operational table's schema."""
    return read_field("image", name, OPERATIONAL_SCHEMAS[table][name])
