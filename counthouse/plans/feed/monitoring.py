"""Change feed monitoring: rejected messages, schema drift and delivery metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    to_date,
    unix_millis,
    when,
)

from counthouse.functions.json_fields import json_type, members
from counthouse.functions.money import coalesce_zero
from counthouse.operators.ordered import OrderedGroups
from counthouse.plans.feed.decode import DELETE, TOPICS, decode_changes, decode, images
from counthouse.sources.schemas import OPERATIONAL_SCHEMAS
from counthouse.workspace import materialize

LATE_AFTER_MILLIS = 60_000


def find_rejected_messages(
    messages: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return the original messages that yield no after-image, with the first matching rejection `reason`."""
    reason = (
        when(~col("topic").isin(list(topics)), "other_topic")
        .when(isnotnull("image"), None)
        .when(isnull("msg_value") | (col("msg_value") == ""), "no_value")
        .when(~col("is_readable"), "unreadable")
        .when(col("op") == DELETE, "delete")
        .otherwise("no_image")
    )
    classified = decode(messages).select(*messages.columns, reason.alias("reason"))
    return classified.where(isnotnull("reason"))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each table's observed fields and JSON types, when they were seen and if its schema declares them."""
    declared_fields = [
        f"{table}.{name}"
        for table, columns in OPERATIONAL_SCHEMAS.items()
        for name in columns
    ]
    return (
        images(messages)
        .select(
            "table_name",
            "arrived_at",
            explode(members("image")).alias("field_name", "value"),
        )
        .groupBy("table_name", "field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("image_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn(
            "declared", concat_ws(".", "table_name", "field_name").isin(declared_fields)
        )
    )


def compute_delivery_metrics(
    messages: DataFrame, late_after_millis: int = LATE_AFTER_MILLIS
) -> DataFrame:
    """Compute volume, redelivery, out-of-order and lag metrics per table and arrival date.

    A change is redelivered if the same row id and LSN arrived earlier, and out of order if a higher
    LSN for that row arrived earlier. Lag is the time from commit to arrival.
    """
    changes = materialize(decode_changes(messages).drop("image"))
    arrival_date = to_date("arrived_at").alias("arrival_date")
    lag_millis = unix_millis("arrived_at") - unix_millis("committed_at")

    ordered_changes = OrderedGroups.of(
        changes, ["table_name", "id"], ["arrived_at", "msg_id"]
    )
    daily_metrics = (
        ordered_changes.with_running_max("furthest_lsn", "lsn")
        .to_frame()
        .groupBy("table_name", arrival_date)
        .agg(
            count("*").alias("change_count"),
            count_if("is_delete").alias("deletes"),
            count_if(col("furthest_lsn") > col("lsn")).alias("out_of_order"),
            count_if(lag_millis > late_after_millis).alias("late"),
            F.max(lag_millis).alias("max_lag_ms"),
        )
    )
    first_deliveries = (
        changes.groupBy("table_name", "id", "lsn")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy("table_name", arrival_date)
        .agg(count("*").alias("first_deliveries"))
    )
    return daily_metrics.join(
        first_deliveries, ["table_name", "arrival_date"], "left"
    ).select(
        "table_name",
        "arrival_date",
        "change_count",
        "deletes",
        (col("change_count") - coalesce_zero("first_deliveries")).alias("redelivered"),
        "out_of_order",
        "late",
        "max_lag_ms",
    )
