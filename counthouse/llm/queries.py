"""Queries that run each operator with its production settings over a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from counthouse.llm import tables
from counthouse.llm.hamming_search import find_nearest_codes, compute_sign_codes
from counthouse.llm.jaccard_join import cluster_near_duplicates
from counthouse.llm.license_templates import load_default_templates
from counthouse.llm.licenses import scan_licenses
from counthouse.llm.line_dedup import delete_repeated_runs
from counthouse.llm.mixing import (
    mix_sources,
    assign_cyclic_weights,
    compute_document_sizes,
)
from counthouse.llm.nearest_neighbours import find_nearest_neighbours
from counthouse.llm.packing import pack_sequences
from counthouse.llm.quality import resample
from counthouse.llm.sharding import ShardTable, assign_shards
from counthouse.llm.text import word_count

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 256
QUERY_FILTER = "vec_id % 20 = 0"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and report the removed lines."""
    return delete_repeated_runs(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with its source's target."""
    document_sizes = compute_document_sizes(
        tables.documents(spark, data_dir), word_count("text")
    )
    allocations = mix_sources(
        document_sizes, assign_cyclic_weights(document_sizes, SOURCE_WEIGHTS)
    ).taken()
    return allocations.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = tables.embeddings(spark, data_dir)
    return find_nearest_neighbours(vectors, vectors.where(QUERY_FILTER))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(tables.documents(spark, data_dir), ShardTable.numbered(SHARDS))


def sign_code_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by sign code Hamming distance for each vector whose id is divisible by 20."""
    codes = compute_sign_codes(tables.embeddings(spark, data_dir))
    return find_nearest_codes(codes, codes.where(QUERY_FILTER))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(
        tables.documents(spark, data_dir), load_default_templates(spark)
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, and flag whether it is sampled."""
    return resample(tables.documents(spark, data_dir), tables.labels(spark, data_dir))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and its link count."""
    return cluster_near_duplicates(tables.documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping duplicate texts in separate sequences."""
    return pack_sequences(
        tables.documents(spark, data_dir), word_count("text"), cluster=xxhash64("text")
    )
