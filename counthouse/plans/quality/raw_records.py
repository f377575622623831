"""Apply the operational schema's constraints and defaults to ingested CDC row images."""

from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    struct,
    translate,
    when,
)

from counthouse.operators.checks import find_rule_violations, find_orphans
from counthouse.operators.latest import greatest_per_key
from counthouse.operators.skew import join_lookup
from counthouse.operators.union import union_all
from counthouse.plans.feed.decode import image_field, image_id
from counthouse.plans.warehouse.staging import CUSTOMERS
from counthouse.sources.stored_table import StoredTable
from counthouse.workspace import materialize

REQUIRED_FIELDS = {
    "customers": ("first_name", "last_name", "email"),
    "accounts": ("customer_id", "account_type", "balance", "currency"),
    "transactions": ("account_id", "txn_type", "amount", "status"),
}

# Maps each child table to (foreign key column, parent table).
FOREIGN_KEYS = {
    "accounts": ("customer_id", "customers"),
    "transactions": ("account_id", "accounts"),
}

FIELD_DEFAULTS = {
    ("accounts", "balance"): Decimal("0.00"),
    ("accounts", "currency"): "USD",
    ("transactions", "status"): "COMPLETED",
}

# Maximum length, in characters, of each text column in the operational schema.
LENGTH_LIMITS = {
    ("customers", "first_name"): 100,
    ("customers", "last_name"): 100,
    ("customers", "email"): 255,
    ("accounts", "account_type"): 50,
    ("accounts", "currency"): 3,
    ("transactions", "txn_type"): 50,
    ("transactions", "status"): 20,
}


def _is_from_table(table: str) -> Column:
    return col("table_name") == table


def _field(table: str, name: str) -> Column:
    """Extract a field from the row images of `table`, returning null for other tables."""
    return when(_is_from_table(table), image_field(table, name))


def find_missing_fields(images: DataFrame) -> DataFrame:
    """Return one row per message and required field that is missing, null or unparseable."""
    rules = {"id": isnotnull("record_id")} | {
        name: ~_is_from_table(table) | isnotnull(image_field(table, name))
        for table, field_names in REQUIRED_FIELDS.items()
        for name in field_names
    }
    violations = find_rule_violations(
        images.withColumn("record_id", image_id()), rules, "column_name"
    )
    return violations.select("msg_id", "column_name", "table_name", "record_id")


def find_constraint_violations(images: DataFrame) -> DataFrame:
    """Return records with a negative balance or a non-positive amount."""
    records = images.select(
        "msg_id",
        "table_name",
        image_id().alias("record_id"),
        _field("accounts", "balance").alias("balance"),
        _field("transactions", "amount").alias("amount"),
    )
    rules = {
        "balance_not_negative": col("balance") >= 0,
        "amount_positive": col("amount") > 0,
    }
    bad_value = coalesce("balance", "amount").alias("bad_value")
    violations = find_rule_violations(records, rules, "rule_name")
    return violations.select(
        "msg_id", "table_name", "rule_name", "record_id", bad_value
    )


def find_foreign_key_violations(images: DataFrame) -> DataFrame:
    """Return referenced customer and account IDs for which no row image was ever received."""
    parent_id = coalesce(
        *(_field(child, key) for child, (key, _) in FOREIGN_KEYS.items())
    )
    records = materialize(
        images.groupBy(
            "table_name", image_id().alias("id"), parent_id.alias("missing_id")
        ).agg(count("*").alias("images"), F.min("arrived_at").alias("first_seen"))
    )
    return (
        union_all(
            find_orphans(
                records.where(_is_from_table(child)),
                "missing_id",
                records.where(_is_from_table(parent)),
                "id",
            )
            for child, (_, parent) in FOREIGN_KEYS.items()
        )
        .groupBy(col("table_name").alias("child_table"), "missing_id")
        .agg(
            F.sum("images").alias("image_count"),
            count("id").alias("child_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def with_defaults(images: DataFrame) -> DataFrame:
    """Select the fields that have defaults, fill their nulls and count the defaults applied per record."""
    records = images.where(
        col("table_name").isin([table for table, _ in FIELD_DEFAULTS])
    ).select(
        "msg_id",
        "table_name",
        image_id().alias("record_id"),
        *(_field(table, name).alias(name) for table, name in FIELD_DEFAULTS),
    )
    null_flags = [
        (_is_from_table(table) & isnull(name)).cast("int")
        for table, name in FIELD_DEFAULTS
    ]
    return records.withColumn("defaults_used", sum(null_flags)).withColumns(
        {
            name: coalesce(name, when(_is_from_table(table), default))
            for (table, name), default in FIELD_DEFAULTS.items()
        }
    )


def find_duplicate_emails(raw: DataFrame) -> DataFrame:
    """Return current and historical (customer, email) pairs whose email another customer has also used.

    `finding` is "duplicate" for an exact match, which violates the schema, and "case_only" if the
    emails differ only in ASCII case. `is_staged` marks the customer's current email.
    """
    records = materialize(
        CUSTOMERS.records(raw)
        .where("customer_id IS NOT NULL")
        .drop("first_name", "last_name")
    )
    latest = greatest_per_key(records, ["customer_id"], CUSTOMERS.precedence)
    normalized_email = translate("email", ascii_uppercase, ascii_lowercase).alias(
        "folded"
    )
    emails = materialize(
        records.where(isnotnull("email"))
        .groupBy(normalized_email, "email", "customer_id")
        .agg(F.min("arrived_at").alias("first_seen"))
    )
    email_groups = emails.groupBy("folded").agg(
        (F.min("customer_id") < F.max("customer_id")).alias("is_shared")
    )
    duplicates = join_lookup(emails, email_groups.where("is_shared"), "folded")
    return (
        join_lookup(
            duplicates,
            duplicates.groupBy("email").agg(count("*").alias("customer_count")),
            "email",
        )
        .join(latest.selectExpr("customer_id", "email AS staged_email"), "customer_id")
        .select(
            "email",
            col("customer_id").cast("bigint"),
            when(col("customer_count") > 1, "duplicate")
            .otherwise("case_only")
            .alias("finding"),
            "customer_count",
            "first_seen",
            col("email").eqNullSafe(col("staged_email")).alias("is_staged"),
        )
    )


def check_text_lengths(images: DataFrame, violations_table: StoredTable) -> DataFrame:
    """Overwrite `violations_table` with over-length values and return a summary row per checked column.

    Length is measured in code points and excludes trailing spaces, which the database would truncate.
    """
    rule_columns = ("table_name", "column_name", "max_length")
    limit_structs = [
        struct(*map(lit, (*column, limit))) for column, limit in LENGTH_LIMITS.items()
    ]
    field_structs = [
        struct(lit(name), lit(limit), _field(table, name))
        for (table, name), limit in LENGTH_LIMITS.items()
    ]
    is_too_long = col("length") > col("max_length")
    lengths = materialize(
        images.select(
            "*",
            inline(array(*field_structs)).alias("column_name", "max_length", "value"),
        )
        .where(isnotnull("value"))
        .withColumn("length", length(rtrim("value")))
        .select(
            *rule_columns,
            "length",
            when(
                is_too_long, struct("msg_id", image_id().alias("record_id"), "value")
            ).alias("finding"),
        )
    )
    violations_table.overwrite(
        lengths.where(is_too_long).select("table_name", "column_name", "finding.*")
    )
    all_rules = images.sparkSession.tvf.inline(array(*limit_structs)).toDF(
        *rule_columns
    )
    return (
        lengths.unionByName(all_rules, allowMissingColumns=True)
        .groupBy(*rule_columns)
        .agg(
            count("length").alias("checked_values"),
            F.max("length").alias("longest"),
            count_if(is_too_long).alias("too_long"),
            F.min("finding.msg_id").alias("first_msg_id"),
        )
    )
