"""Graph analyses of the loan history: renewal chains and groups of client units that share risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull

from counthouse.functions.money import sum_money
from counthouse.operators.graph import connected_components, find_roots
from counthouse.operators.skew import join_lookup
from counthouse.plans.lending.loans import get_latest_loan_records
from counthouse.plans.organisation import is_real_unit
from counthouse.workspace import materialize


def resolve_renewal_chains(loans: DataFrame) -> DataFrame:
    """Return each operation's root loan, renewal count and original opening date.

    An operation that is referenced as a parent but has no rows of its own is treated as a root.
    Chains that lead into a cycle have no root.
    """
    operations = materialize(
        loans.where(isnotnull("num_operacao"))
        .groupBy(col("num_operacao").alias("node"))
        .agg(
            F.min("num_operacao_ant").alias("parent"),
            F.min("dt_abertura").alias("opened"),
        )
    )
    roots = operations.where(isnull("parent")).selectExpr(
        "node", "node AS root", "0L AS steps", "opened"
    )
    renewals = find_roots(operations.where(isnotnull("parent"))).join(
        operations.selectExpr("node AS root", "opened"), "root", "left"
    )
    return roots.unionByName(renewals).selectExpr(
        "node AS num_operacao",
        "root AS root_operation",
        "CAST(steps AS int) AS renewals",
        "opened AS root_opened",
        "root IS NULL AS in_circle",
    )


def find_connected_groups(loans: DataFrame, day: date) -> DataFrame:
    """Group client units linked by a shared person or joint loan, with unit and group exposure on `day`."""
    holdings = materialize(
        loans.where(is_real_unit()).select("c_nuc", "c_nic", "num_operacao").distinct()
    )
    edges = _build_edges(holdings, "c_nic").unionByName(
        _build_edges(holdings, "num_operacao")
    )
    unit_exposure = (
        get_latest_loan_records(
            loans.where(col("dt_processamento") == day), ["c_nuc", "vl_devedor"]
        )
        .groupBy("c_nuc")
        .agg(sum_money("vl_devedor").alias("unit_owed"))
    )
    units = materialize(
        holdings.select("c_nuc")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "c_nuc"),
            "c_nuc",
            "left",
        )
        .join(unit_exposure, "c_nuc", "left")
        .select("c_nuc", coalesce("component", "c_nuc").alias("group_id"), "unit_owed")
        .fillna({"unit_owed": 0})
    )
    group_totals = units.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_money("unit_owed").alias("group_owed")
    )
    return join_lookup(units, group_totals, "group_id").select(
        "c_nuc", "group_id", "group_size", "unit_owed", "group_owed"
    )


def _build_edges(holdings: DataFrame, join_key: str) -> DataFrame:
    """Link each unit to the smallest unit ID with the same `join_key` value, avoiding all-pairs edges."""
    members = holdings.where(isnotnull(join_key)).select(
        join_key, col("c_nuc").alias("source")
    )
    min_unit_ids = members.groupBy(join_key).agg(F.min("source").alias("target"))
    return (
        join_lookup(members.distinct(), min_unit_ids, join_key)
        .drop(join_key)
        .where("source <> target")
    )
