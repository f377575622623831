"""Row numbers, running aggregates and lag/lead within groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    spark_partition_id,
    struct,
)

from counthouse.functions.columns import ColumnOrName
from counthouse.operators.skew import build_hot_key_filter
from counthouse.workspace import materialize

SLICE_COLUMN = "_slice"
GLOBAL_KEY_COLUMN = "_whole_table"
CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions that spread large groups across tasks.

    Large groups are range-partitioned into contiguous slices of the sort order. A window runs
    within each slice, and values carried over from other slices (their sum, their last row) come
    from a summary with one row per slice. That summary has at most one row per shuffle partition
    plus one per large group, so it is broadcast. Small groups are not sliced and use a single
    regular window.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Self:
        """Build from many groups, slicing only those with hot keys. Scans `df` more than once."""
        if not keys:
            return cls.of_few(df, keys, order)
        is_hot_key = build_hot_key_filter(df, keys)
        if is_hot_key is None:
            return cls(df, keys, order, is_sliced=False)
        sliced_df = _range_partition(df.where(is_hot_key), keys, order)
        combined_df = df.where(~is_hot_key).unionByName(
            sliced_df, allowMissingColumns=True
        )
        return cls(combined_df, keys, order, is_sliced=True)

    @classmethod
    def of_few(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Self:
        """Build from a few large groups, such as reporting dates. Empty `keys` means one global group."""
        if not keys:
            df = df.withColumn(GLOBAL_KEY_COLUMN, lit(True))
            keys = [GLOBAL_KEY_COLUMN]
        return cls(_range_partition(df, keys, order), keys, order, is_sliced=True)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN, GLOBAL_KEY_COLUMN)

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def with_row_number(self, name: str) -> Self:
        """Add a one-based bigint row number within each group."""
        return self.with_running_sums({name: lit(1)})

    def with_running_sums(self, values: Mapping[str, ColumnOrName]) -> Self:
        """Add the running sum of each value, including the current row."""
        return self._with_running(values, F.sum, lambda a, b: coalesce(a + b, a, b))

    def with_running_max(self, name: str, value: ColumnOrName) -> Self:
        """Add the running maximum of `value`, including the current row."""
        return self._with_running({name: value}, F.max, greatest)

    def with_previous(self, name: str, value: ColumnOrName) -> Self:
        """Add the previous row's value (lag). The sort order must be ascending with no ties."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: ColumnOrName) -> Self:
        """Add the next row's value (lead). The sort order must be ascending with no ties."""
        return self._with_neighbour(name, value, lead, min_by)

    def _with_running(
        self,
        values: Mapping[str, ColumnOrName],
        agg_fn: Callable[[ColumnOrName], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> Self:
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_aggs = {
            name: agg_fn(value).over(running_window) for name, value in values.items()
        }
        df = self.rows.withColumns(running_aggs)
        if self.is_sliced:
            preceding_window = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carried(
                df,
                summary=[agg_fn(value).alias(name) for name, value in values.items()],
                carried=struct(
                    *(
                        agg_fn(name).over(preceding_window).alias(name)
                        for name in values
                    )
                ),
            ).withColumns(
                {
                    name: combine_fn(col(name), col(CARRY_COLUMN)[name])
                    for name in values
                }
            )
        return replace(self, rows=df.drop(CARRY_COLUMN))

    def _with_neighbour(
        self,
        name: str,
        value: ColumnOrName,
        offset_fn: Callable[[ColumnOrName], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> Self:
        # Wrap the value in a struct to distinguish a null value from a slice boundary.
        wrapped = named_struct(lit("value"), value)
        df = self.rows.withColumn(name, offset_fn(wrapped).over(self._within_slice()))
        if self.is_sliced:
            df = self._with_carried(
                df,
                summary=[boundary_fn(wrapped, struct(*self.order)).alias(name)],
                carried=offset_fn(name).over(self._across_slices()),
            ).withColumn(name, coalesce(name, CARRY_COLUMN))
        return replace(
            self, rows=df.withColumn(name, col(name)["value"]).drop(CARRY_COLUMN)
        )

    def _within_slice(self) -> WindowSpec:
        partition_columns = [*self.keys, SLICE_COLUMN] if self.is_sliced else self.keys
        return Window.partitionBy(*partition_columns).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _with_carried(
        self, df: DataFrame, summary: list[Column], carried: Column
    ) -> DataFrame:
        """Join each row to its slice's carry-over value, computed from the group's other slice summaries."""
        # Struct equality is null-safe per field, so groups with a null key still match their summary.
        join_key = struct(*self.keys, SLICE_COLUMN).alias("_address")
        summaries = (
            self.rows.where(isnotnull(SLICE_COLUMN))
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*summary)
        )
        carry_lookup = broadcast(
            summaries.select(join_key, carried.alias(CARRY_COLUMN))
        )
        return (
            df.select("*", join_key)
            .join(carry_lookup, "_address", "left")
            .drop("_address")
        )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows into numbered slices, materializing them because the bounds are sampled.

    The input partition id is the last sort key, so even a large run of tied rows can be split.
    """
    partitioned = df.withColumn(SLICE_COLUMN, spark_partition_id()).repartitionByRange(
        *keys, *order, SLICE_COLUMN
    )
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))
