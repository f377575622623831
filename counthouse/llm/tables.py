"""Readers for the corpus tables, stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from counthouse.session import configure_session


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: `quality` and `toxic`, each 0 or 1, for a subset of `doc_id`s."""
    return _read(spark, data_dir, "labels")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return _read(spark, data_dir, "embeddings")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
