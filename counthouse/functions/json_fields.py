"""Typed fields of semi-structured values. What is missing or unreadable as its type is null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    timestamp_micros,
    try_variant_get,
    when,
)

from counthouse.functions.columns import ColumnOrName, as_column

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# In the extended or the basic form, and down to hours, minutes, seconds or a fraction.
ZONED_ISO_TIME_PATTERN = (
    r"^(?<year>\d{4})-?(?<month>\d\d)-?(?<day>\d\d)[T ]"
    r"(?<hour>\d\d)(:?(?<minute>\d\d)(:?(?<second>\d\d)([.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(:?\d\d)?)$"
)
ISO_TIME_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
)
EMPTY_TIME_FIELD_PATTERN = "(?<=:)(?=[:.])"

# Epoch microseconds of the first and the last instant of the years 1 to 9999.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999


def read_field(value: ColumnOrName, name: str, data_type: str) -> Column:
    """A member of a variant object as `data_type`.

    Going through the member's text reads a number in quotes as that number, and keeps `true` or
    `1.5` from passing as an integer.
    """
    text = try_variant_get(value, f"$.{name}", "string")
    if data_type == "timestamp":
        return parse_timestamp(text)
    if data_type == "bigint":
        return parse_integer(text)
    if data_type == "double":
        text = when(text.rlike(DECIMAL_PATTERN), text)
    return text.try_cast(data_type)


def parse_integer(text: Column) -> Column:
    """A whole number, even if it is written like `7.0` or `7e3`."""
    number = text.try_cast("decimal(38,19)")
    return coalesce(
        text.try_cast("bigint"), when(number % 1 == 0, number.try_cast("bigint"))
    )


def parse_timestamp(text: Column) -> Column:
    """An instant written as epoch microseconds or as ISO-8601 text with a zone."""
    # The form is told first, because a cast that fails is far slower than one that succeeds.
    in_micros = when(
        ~text.contains("T") & ~text.contains(":"),
        micros_to_timestamp(parse_integer(text)),
    )
    in_full = regexp_replace(
        regexp_replace(text, ZONED_ISO_TIME_PATTERN, ISO_TIME_REPLACEMENT),
        EMPTY_TIME_FIELD_PATTERN,
        "00",
    )
    return in_micros.when(
        text.rlike(ZONED_ISO_TIME_PATTERN), in_full.try_cast("timestamp")
    )


def micros_to_timestamp(micros: Column) -> Column:
    return when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), timestamp_micros(micros)
    )


def members(value: ColumnOrName) -> Column:
    """The members of a variant object as a map, null for any other kind of value."""
    return as_column(value).try_cast("map<string,variant>")


def json_type(value: ColumnOrName) -> Column:
    """How a variant is written in JSON: string, number, boolean, null, object or array."""
    kind = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(kind))
        .when(kind != "VOID", "number")
        .otherwise("null")
    )
