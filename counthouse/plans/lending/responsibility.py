"""Branch assignment history for client units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number

from counthouse.functions.columns import is_distinct_from


def build_branch_periods(unit_branches: DataFrame) -> DataFrame:
    """Collapse each unit's snapshots into contiguous validity periods with one branch each (SCD Type 2).

    If a date has multiple branches, the lowest code is used. Missing dates do not end a period.
    """
    unit_window = Window.partitionBy("c_nuc").orderBy("valid_from")
    snapshots = (
        unit_branches.dropna()
        .groupBy("c_nuc", col("dt_processamento").alias("valid_from"))
        .agg(F.min("c_orgao_resp").alias("c_orgao_resp"))
    )
    remaining_count = (
        count("*").over(Window.partitionBy("c_nuc"))
        - row_number().over(unit_window)
        + 1
    )
    period_starts = snapshots.withColumns(
        {
            "previous_branch": lag("c_orgao_resp").over(unit_window),
            "remaining": remaining_count,
        }
    ).where(is_distinct_from("c_orgao_resp", "previous_branch"))
    date_count = col("remaining") - lead("remaining", default=0).over(unit_window)
    return period_starts.select(
        "c_nuc",
        "valid_from",
        "c_orgao_resp",
        lead("valid_from").over(unit_window).alias("valid_to"),
        date_count.cast("int").alias("date_count"),
        "previous_branch",
    )
