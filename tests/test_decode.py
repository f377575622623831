"""Tests for decoding CDC messages. All messages, including the malformed ones, are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import format_string, length, parse_json

from counthouse.functions.json_fields import read_field
from counthouse.plans.feed.decode import decode_changes, image_id, images
from counthouse.plans.feed.monitoring import find_rejected_messages
from tests.builders import (
    at,
    change,
    make_df,
    make_message,
    collect_sorted_rows,
    make_source_df,
)

DECODE_CASES = {
    "bigint": {
        **dict.fromkeys(["7", '"7"', "7.0", '"7.0"', "0.7e1", '"70e-1"'], 7),
        **dict.fromkeys(["1e30", "1.5", '"1.5"', "true", '"n/a"']),
        "9223372036854775807": 2**63 - 1,
    },
    "double": {
        "-0.25": -0.25,
        '"12.5"': 12.5,
        "1e3": 1000.0,
        '"NaN"': None,
        '"1d"': None,
        "[1]": None,
    },
    "decimal(18,2)": {
        "9999999999999999.99": Decimal("9999999999999999.99"),
        '"3"': 3,
        '"n/a"': None,
    },
    "string": {'" A\\u00e9\\n"': " Aé\n", '""': "", '"null"': "null", "null": None},
    "timestamp": {
        "1743465600000001": at("2025-04-01 00:00:00.000001"),
        '"1743465600000001"': at("2025-04-01 00:00:00.000001"),
        '"2025-04-01T01:00:00.000001+01:00"': at("2025-04-01 00:00:00.000001"),
        '"2025-04-01T00:00:00Z"': at("2025-04-01"),
        '"2025-04-01T10:00Z"': at("2025-04-01 10:00"),
        '"20250401T100000Z"': at("2025-04-01 10:00"),
        '"2025-04-01T10-03"': at("2025-04-01 13:00"),
        '"20250401T103000,25+0530"': at("2025-04-01 05:00:00.25"),
        '"2025-04-01T00:00:00"': None,
        '"2025-02-30T00:00:00Z"': None,
        "9223372036854775807": None,
    },
}


@pytest.mark.parametrize("data_type", DECODE_CASES)
def test_read_field_returns_typed_value_or_null(spark, data_type):
    texts_df = make_df(
        spark, "text string", [(text,) for text in DECODE_CASES[data_type]]
    )
    value = parse_json(format_string('{"field": %s}', "text"))
    assert (
        dict(
            collect_sorted_rows(texts_df, "text", read_field(value, "field", data_type))
        )
        == DECODE_CASES[data_type]
    )


def test_every_message_yields_row_image_or_rejection_reason(spark):
    expected_reasons = {
        ' {"after": {"id": 1}}\n': None,
        '{"payload": {"after": {"memo": null}}}': None,
        '{"payload": "text", "after": {"id": 1}}': None,
        None: "no_value",
        "": "no_value",
        " ": "unreadable",
        "null": "unreadable",
        '{"after": {"id": 1}': "unreadable",
        '{"after": {"id": 1}}}': "unreadable",
        '{"after": {"id": 1}}]': "unreadable",
        '{"op":"c","after":{"id":1}},"end"] junk': "unreadable",
        '{"op": "d", "after": null}': "delete",
        '{"op": "u", "after": {}}': "no_image",
    }
    messages = [
        make_message(msg_id, "accounts", value)
        for msg_id, value in enumerate(expected_reasons)
    ]
    messages_df = make_source_df(
        spark,
        "bank_changes",
        [*messages, make_message(99, "audit", '{"after": {"id": 1}}')],
    )

    actual_reasons = dict(
        collect_sorted_rows(find_rejected_messages(messages_df), "msg_id", "reason")
    )
    assert actual_reasons.pop(99) == "other_topic"
    assert actual_reasons == {
        msg_id: reason
        for msg_id, reason in enumerate(expected_reasons.values())
        if reason
    }
    assert collect_sorted_rows(images(messages_df), "msg_id") == [(0,), (1,), (2,)]


def test_decodes_row_image_with_long_string_and_duplicate_json_key(spark):
    value = '{"after": {"id": 1, "memo": "%s", "id": 2}}' % ("é" * 300_000)
    images_df = images(
        make_source_df(spark, "bank_changes", [make_message(1, "accounts", value)])
    )
    memo_length = length(read_field("image", "memo", "string"))
    assert tuple(images_df.select(image_id(), memo_length).first()) == (2, 300_000)


def test_decode_changes_requires_known_op_lsn_and_id(spark):
    messages = [
        change(1, "accounts", "2025-04-01", "c", id=5),
        change(2, "accounts", "2025-04-01", "d", id=5),
        change(3, "accounts", "2025-04-01", "t", id=5),
        change(4, "accounts", "2025-04-01", "u", balance=1),
        make_message(5, "accounts", '{"op": "u", "after": {"id": 5}}'),
    ]
    changes_df = decode_changes(make_source_df(spark, "bank_changes", messages))
    assert collect_sorted_rows(changes_df, "lsn", "id", "is_delete") == [
        (1, 5, False),
        (2, 5, True),
    ]
