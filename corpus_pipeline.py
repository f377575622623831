"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last return the `documents` columns and pass through any extra columns,
regardless of name. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from counthouse.llm import tables
from counthouse.llm.documents import document_key, unique_column_name
from counthouse.llm.jaccard_join import drop_near_duplicates
from counthouse.llm.line_dedup import delete_repeated_runs
from counthouse.llm.mixing import (
    mix_sources,
    assign_cyclic_weights,
    compute_document_sizes,
)
from counthouse.llm.packing import pack_sequences
from counthouse.llm.quality import filter_resampled
from counthouse.llm.queries import SOURCE_WEIGHTS
from counthouse.llm.text import WORD_PATTERN, word_count
from counthouse.workspace import IterationCheckpointer, short_lived_work


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled good, using importance resampling.

    Junk, toxic, null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_resampled(docs, tables.labels(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, and drop documents left with no words as a result.

    Null and blank texts are kept, and duplicate rows are not deduplicated against each other.
    `n_chars` is recomputed for modified documents.
    """
    deleted_column = unique_column_name("deleted_lines", docs)
    has_deletions = size(deleted_column) > 0
    deduped_df = delete_repeated_runs(docs, deleted_column=deleted_column).where(
        ~has_deletions | col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn(
        "n_chars", when(has_deletions, length("text")).otherwise(col("n_chars"))
    ).drop(deleted_column)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last. Null and blank texts are not grouped, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source has its target share of the word count.

    The null source sorts last. Documents with no words are dropped, and duplicate rows are sampled
    the same number of times.
    """
    sizes_df = compute_document_sizes(docs, word_count("text"), document_key())
    return mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    ).apply_to(docs, document_key())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, keeping upsampled copies of a text in separate sequences.

    Duplicate rows are numbered as copies. A document with no words gets one row and no sequence.
    """
    return pack_sequences(docs, word_count("text"), cluster=xxhash64("text"))


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output to Parquet for the next stage to read.

    A stage's temporary tables and the previous checkpoint are deleted as soon as its output is written.
    """
    docs = tables.documents(spark, sf_dir)
    checkpoint = IterationCheckpointer()
    for _, stage in STAGES:
        with short_lived_work():
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
