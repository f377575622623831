"""Totals at every level of a hierarchy in one pass."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping


def roll_up(
    df: DataFrame,
    by: Sequence[str],
    levels: Sequence[Sequence[str]],
    measures: Sequence[Column],
    level_column: str,
    grand_total: bool = False,
) -> DataFrame:
    """Aggregate within `by` at each hierarchy level, from the top (1) down; the grand total is level 0.

    A level is a group of columns, such as a code and its label, that are null at the levels above
    it. The level number distinguishes these subtotal nulls from null codes in the data.
    """
    depths = range(0 if grand_total else 1, len(levels) + 1)
    grouping_sets = [[*by, *chain.from_iterable(levels[:depth])] for depth in depths]
    level = len(levels) - sum(grouping(columns[0]) for columns in levels)
    return df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        level.cast("int").alias(level_column), *measures
    )
