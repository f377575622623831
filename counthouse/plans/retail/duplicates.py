"""Entity resolution for customer records that likely belong to one person despite different emails.

Two records have the *same mailbox* if their emails match up to the first + or @. They have a
*similar name* if the first names match and the last names are within edit distance 1. Matching
ignores case and leading or trailing spaces. An empty mailbox or first name never matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    struct,
    substr,
    trim,
    xxhash64,
)

from counthouse.operators.graph import connected_components
from counthouse.operators.pairs import expand_member_pairs
from counthouse.operators.skew import join_lookup
from counthouse.workspace import materialize


def find_duplicate_pairs(customers: DataFrame) -> DataFrame:
    """Return all pairs of customers with the same mailbox, a similar name or both."""
    match_keys = materialize(_build_match_keys(customers))
    shared_keys = match_keys.groupBy("group").count().where("count > 1")
    exact_matches = shared_keys.select("group", col("group").alias("other_group"))
    return (
        expand_member_pairs(
            match_keys, exact_matches.unionByName(_find_similar_names(match_keys))
        )
        .groupBy(col("id").alias("customer_id"), "other_id")
        .agg(
            bool_or(isnotnull("group.mailbox")).alias("same_mailbox"),
            bool_or(isnotnull("group.first_name")).alias("similar_name"),
        )
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each duplicate customer with the minimum ID and size of its connected component.

    Unlike listing all pairs, this scales linearly with the number of records: each is linked to
    the minimum ID for its mailbox or name, and similar names are linked through their minimum IDs.
    """
    match_keys = materialize(_build_match_keys(customers))
    min_ids = match_keys.groupBy("group").agg(F.min("id").alias("target"))
    exact_edges = join_lookup(match_keys, min_ids, "group").selectExpr(
        "id AS source", "target"
    )
    fuzzy_edges = (
        _find_similar_names(match_keys)
        .join(min_ids, "group")
        .join(
            min_ids.selectExpr("`group` AS other_group", "target AS source"),
            "other_group",
        )
        .select("source", "target")
    )
    components = connected_components(
        exact_edges.unionByName(fuzzy_edges).where("source <> target")
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return join_lookup(components, component_sizes, "component").selectExpr(
        "node AS customer_id", "component AS group_id", "group_size"
    )


def _build_match_keys(customers: DataFrame) -> DataFrame:
    """Return one (`id`, `group`) row for each customer's mailbox key and one for their name key."""
    first, last, email = (
        lower(trim(name)) for name in ("first_name", "last_name", "email")
    )
    null_string = lit(None).cast("string")

    def build_key(mailbox: Column, first_name: Column, last_name: Column) -> Column:
        return struct(
            mailbox.alias("mailbox"),
            first_name.alias("first_name"),
            last_name.alias("last_name"),
        )

    key_array = array(
        build_key(regexp_extract(email, r"\A[^+@]*", 0), null_string, null_string),
        build_key(null_string, first, last),
    )
    match_keys = customers.select("id", explode(key_array).alias("group"))
    return match_keys.where(coalesce("group.mailbox", "group.first_name") != "")


def _find_similar_names(match_keys: DataFrame) -> DataFrame:
    """Return name pairs, in both directions, with equal first names and last names at edit distance 1.

    Blocking keys are patterns with a wildcard at one character or insertion point of the last name.
    Distinct names share a pattern if and only if they are one edit apart, so block size is bounded
    by the alphabet size, regardless of how many customers have those names.

    There are two patterns per character, so pattern rows carry a surrogate ID instead of the name.
    Spark estimates the size of both patterns and names from the names' compressed files. The merge
    hints prevent a broadcast based on that estimate, which would make every task hold all the rows.
    """
    last_name = col("group.last_name")
    position = col("place")
    pattern_hash = xxhash64(
        "group.first_name",
        position,
        left(last_name, position),
        substr(last_name, position + 1 + col("covered")),
    )
    names = match_keys.where(isnotnull(last_name)).select("group").distinct()
    names_with_ids = materialize(
        names.withColumn("number", monotonically_increasing_id())
    )
    patterns = (
        names_with_ids.withColumn("place", explode(sequence(lit(0), length(last_name))))
        .withColumn("covered", explode(lit([0, 1])))
        .where(position + col("covered") <= length(last_name))
        .select("number", pattern_hash.alias("pattern"))
    )
    candidate_pairs = (
        # Rename columns only after the join so that both sides reuse the same shuffle.
        patterns.alias("one")
        .join(patterns.alias("other").hint("merge"), "pattern")
        .selectExpr("one.number", "other.number AS other_number")
        .where("number <> other_number")
        .distinct()
    )
    return (
        candidate_pairs.join(names_with_ids.hint("merge"), "number")
        .join(
            names_with_ids.toDF("other_group", "other_number").hint("merge"),
            "other_number",
        )
        # Compare the actual names to rule out hash collisions.
        .where(col("group.first_name") == col("other_group.first_name"))
        .where(levenshtein(last_name, "other_group.last_name") == 1)
        .select("group", "other_group")
    )
