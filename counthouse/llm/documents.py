"""Helpers for building document keys and joining operator results back to the input rows.

Each operator works on its own narrow projection to avoid column name collisions. An output column
replaces any input column of the same name, as with `withColumn`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a non-null composite key that sorts documents by id, with null ids last.

    Rows with the same id and text are the same document. Rows with the same id but different texts
    are distinct documents, ordered by text hash.
    """
    return struct(
        isnull(id_column).alias("has_no_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    key = document_key(id_column, text_column)
    return documents.select(
        key.alias("key"), col(text_column).cast("string").alias("text")
    )


def join_by_key(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `results_df` onto `df`. `results_df` must have at most one row per `key`."""
    result_columns = [name for name in results_df.columns if name != "key"]
    join_key = unique_column_name("key", df, results_df)
    keyed_df = df.withColumn(join_key, key).drop(*result_columns)
    return keyed_df.join(
        results_df.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_columns = {column.lower() for df in dfs for column in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name


def declared(df: DataFrame, *names: str) -> str:
    """Return a nullable DDL schema for the given columns, so a task can pass them through regardless of type."""
    return df.select(*names).schema.toNullable().toDDL()
