"""Rewrites the small files of minute-by-minute landing into few large ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, lit, pmod, xxhash64

from counthouse.functions.columns import align_to_schema
from counthouse.plans.feed.decode import image_id
from counthouse.plans.feed.landing import (
    FILE_NAMES,
    LANDED_CHANGE,
    RECORDS,
    LandingArea,
    file_name,
    with_file_facts,
)
from counthouse.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024
FOLDER = ["table_name", "date"]
COMPACTED_SCHEMA = {
    "holds": "string",
    "table_name": "string",
    "date": "date",
    **LANDED_CHANGE,
    "file_name": "string",
}


def compact_landing(
    landing: LandingArea,
    since: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the date folders from `since` on that have new small files, and report on each of them.

    The large files are published in one step with the names of the small ones that they replace,
    and only if every folder holds as many records as before. From then on readers of the landing
    area leave those small files closed, and a retention policy may remove them once they are loaded.
    """
    compacted = landing.compacted
    records = landing.read_files(landing.uncompacted_files(since)).withColumnRenamed(
        "landing_date", "date"
    )
    names = materialize(
        records.select(*FOLDER, file_name("source_file").alias("file_name")).distinct()
    )
    touched = compacted.partitions_of(_tag_record_type(RECORDS, names))
    if compacted.exists():
        earlier = with_file_facts(compacted.read(touched)).withColumnRenamed(
            "landing_date", "date"
        )
        records = records.unionByName(earlier)
    folders = materialize(_summarize_input_files(records))
    dealt = _repartition_by_file_size(records, folders, target_bytes)
    draft = compacted.draft(_tag_record_type(RECORDS, dealt), rebalance=False)

    written = _summarize_compacted(compacted.read_draft(draft))
    report = materialize(folders.join(written, FOLDER, "full"))
    if mismatch := report.where("records IS DISTINCT FROM records_before").head():
        raise RuntimeError(
            f"Compaction changed a record count and was not published: {mismatch}"
        )
    compacted.publish(
        draft,
        compacted.draft(_tag_record_type(FILE_NAMES, names.drop(*FOLDER))),
        replacing=touched,
    )
    return report.select(
        "table_name",
        col("date").alias("landing_date"),
        "records",
        "distinct_ids",
        "min_msg_id",
        "max_msg_id",
        "files_before",
        "files_after",
    )


def _tag_record_type(content: str, rows: DataFrame) -> DataFrame:
    return align_to_schema(rows.withColumn("holds", lit(content)), COMPACTED_SCHEMA)


def _summarize_input_files(records: DataFrame) -> DataFrame:
    files = records.groupBy(*FOLDER, "source_file", "bytes").count()
    return files.groupBy(*FOLDER).agg(
        count("*").alias("files_before"),
        F.sum("count").alias("records_before"),
        F.sum("bytes").alias("bytes"),
    )


def _repartition_by_file_size(
    records: DataFrame, folders: DataFrame, target_bytes: int
) -> DataFrame:
    """Deal each folder's records to as many consecutive tasks as it should have files."""
    all_bytes = folders.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(
        all_bytes // target_bytes + 1,
        records.sparkSession.sparkContext.defaultParallelism,
    )
    file_number = pmod(xxhash64("msg_id"), ceil(col("bytes") / target_bytes))
    task = pmod(F.hash(*FOLDER) + file_number, tasks).cast("int")
    sized = records.drop("bytes").join(folders, FOLDER)
    return sized.repartitionById(tasks, task).select(*FOLDER, *LANDED_CHANGE)


def _summarize_compacted(compacted: DataFrame) -> DataFrame:
    records = compacted.withColumns(
        {"id": image_id(), "file": col("_metadata.file_name")}
    )
    return records.groupBy(*FOLDER).agg(
        count("*").alias("records"),
        count_distinct("id").alias("distinct_ids"),
        F.min("msg_id").alias("min_msg_id"),
        F.max("msg_id").alias("max_msg_id"),
        count_distinct("file").alias("files_after"),
    )
