"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from counthouse.operators.ordered import OrderedGroups


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Add to each row the non-key columns of the latest matching event at or before `row_time`.

    Every input row appears exactly once. The added columns are null if no event matches; null keys
    and timestamps never match. Timestamp ties go to the event with the greatest column values.

    Both sides are unioned into one timeline per key and the latest event is forward-filled, so the
    join costs a sort instead of a per-key cross join.
    """
    event_columns = [
        event_time,
        *(name for name in events.columns if name not in (*keys, event_time)),
    ]
    timeline = df.withColumns(
        {"_time": col(row_time), "_is_row": lit(True)}
    ).unionByName(
        events.dropna(subset=[*keys, event_time]).select(
            *keys,
            col(event_time).alias("_time"),
            lit(False).alias("_is_row"),
            struct(*event_columns).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    ordered_groups = OrderedGroups.of(timeline, keys, order=["_time", "_is_row"])
    forward_filled = ordered_groups.with_running_max("_latest", "_event").to_frame()
    return forward_filled.where("_is_row").select(*df.columns, "_latest.*")
