"""Raw tables that store each landed record as one semi-structured value, regardless of its schema.

A raw record has a `table_name`, a variant `image`, an arrival time (`arrived_at`) and load metadata
(`loaded_at`, `load_date`). Records whose `origin` is the feed also carry their feed position
(`lsn`, `msg_id`, `committed_at`). Extract rows have no LSN; they use the extract timestamp as
`committed_at` and, in microseconds, as `msg_id`.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    current_timestamp,
    lit,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from counthouse.functions.columns import align_to_schema
from counthouse.operators.union import union_all
from counthouse.plans.feed.decode import TOPIC_PREFIX, images
from counthouse.plans.feed.landing import (
    LANDED_CHANGE,
    LandingArea,
    file_facts,
    file_name,
)
from counthouse.sources.catalog import FILES_PER_BATCH
from counthouse.sources.parquet_files import (
    accept_any_layout,
    damaged_files,
    file_schema,
    load_files,
    row_as_variant,
)
from counthouse.sources.schemas import OPERATIONAL_SCHEMAS, Columns, to_ddl
from counthouse.streaming.job import MicroBatch, StreamJob

FEED, EXTRACT = "feed", "extract"

RAW_RECORD_SCHEMA: Columns = {
    **LANDED_CHANGE,
    "origin": "string",
    "landing_date": "date",
    "source_file": "string",
    "loaded_at": "timestamp",
    "table_name": "string",
    "load_date": "date",
}
CORRUPT_FILE_SCHEMA: Columns = {
    "source_file": "string",
    "bytes": "bigint",
    "found_at": "timestamp",
}


class RawTables(StreamJob):
    """The raw tables and the job that loads them from a stream of landing file names.

    The checkpoint tracks processed files, so none is loaded twice, even after a restart. Each file is
    read with its own schema. Corrupt files are skipped and recorded; any other error fails the
    batch, which is retried on the next start.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.corrupt = self._table("corrupt_files")
        self.records = self._table("records", "table_name", "load_date")

    def load(
        self,
        landing: LandingArea,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Append records from all new landing files. Without a trigger interval (`every`), stop once caught up."""
        return self.start(landing.file_stream(files_per_batch), every)

    def append(self, records: DataFrame) -> None:
        """Append records that do not come from a landing file, such as the output of `build_raw_from_feed`."""
        self.records.append(_add_load_metadata(records))

    def exists(self) -> bool:
        return self.records.exists()

    def read(self) -> DataFrame:
        """Read all raw records. Filters on `table_name` and `load_date` enable partition pruning."""
        return self.records.read_like(self._no_rows(RAW_RECORD_SCHEMA))

    def corrupt_files(self) -> DataFrame:
        return self.corrupt.read_like(self._no_rows(CORRUPT_FILE_SCHEMA))

    def unloaded_files(self, landing: LandingArea) -> DataFrame:
        """Return landing files with no loaded records: those that are corrupt, new, empty or uncommitted."""
        name_col = file_name("source_file").alias("name")
        landing_files = (
            landing.all_files()
            .selectExpr("path AS source_file", "bytes")
            .select("*", name_col)
        )
        corrupt = self.corrupt_files().select(name_col, lit(True).alias("is_corrupt"))
        unloaded = landing_files.join(
            self.read().select(name_col).distinct(), "name", "left_anti"
        )
        return unloaded.join(corrupt, "name", "left").drop("name").fillna(False)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.records):
            return
        schemas = {
            file.path: file_schema(self.spark, file.path, file.bytes)
            for file in batch.rows.collect()
        }
        try:
            self._load_files(batch, schemas)
        except (Py4JJavaError, PySparkException):
            candidate_paths = [
                path for path, schema in schemas.items() if schema is not None
            ]
            if not (corrupt_paths := damaged_files(self.spark, candidate_paths)):
                raise
            self._load_files(batch, schemas | dict.fromkeys(corrupt_paths))

    def result(self) -> DataFrame:
        return self.read()

    def _load_files(
        self, batch: MicroBatch, schemas: Mapping[str, pa.Schema | None]
    ) -> None:
        paths_by_schema = defaultdict(list)
        for path, schema in schemas.items():
            paths_by_schema[schema].append(path)
        corrupt_paths = paths_by_schema.pop(None, [])
        # Each streaming query has its own session, so these settings do not affect other jobs.
        session = accept_any_layout(batch.rows.sparkSession)
        dfs = [
            _add_load_metadata(_read_records(session, paths, schema))
            for schema, paths in paths_by_schema.items()
        ]
        staged = self.records.draft(
            union_all(dfs or [self._no_rows(RAW_RECORD_SCHEMA)])
        )
        if corrupt_paths and batch.is_new_to(self.corrupt):
            corrupt = batch.rows.where(col("path").isin(corrupt_paths)).withColumn(
                "found_at", current_timestamp()
            )
            self.corrupt.append(
                align_to_schema(corrupt, CORRUPT_FILE_SCHEMA), batch.notes
            )
        self.records.publish(staged, notes=batch.notes)

    def _no_rows(self, schema: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet().limit(0)


def _read_records(
    spark: SparkSession, paths: Sequence[str], schema: pa.Schema
) -> DataFrame:
    """Read raw records from files that share a schema, containing either landed changes or extract rows."""
    df = load_files(spark.read.format("parquet"), paths)
    file_metadata = file_facts(df)
    if ("image", "variant") in df.dtypes and set(df.columns) <= set(LANDED_CHANGE):
        columns = {name: col(name) for name in df.columns} | {"origin": lit(FEED)}
    else:
        extracted_at = coalesce(
            file_metadata["extracted_at"], file_metadata["written_at"]
        )
        columns = {
            "msg_id": unix_micros(extracted_at),
            "arrived_at": file_metadata["written_at"],
            "committed_at": extracted_at,
            "image": row_as_variant(df, schema),
            "origin": lit(EXTRACT),
        }
    columns |= {
        name: file_metadata[name]
        for name in ("table_name", "landing_date", "source_file")
    }
    return df.select(*(expr.alias(name) for name, expr in columns.items()))


def _add_load_metadata(records: DataFrame) -> DataFrame:
    load_metadata = {"loaded_at": current_timestamp(), "load_date": current_date()}
    return align_to_schema(records.withColumns(load_metadata), RAW_RECORD_SCHEMA)


def build_raw_from_feed(
    messages: DataFrame, tables: Sequence[str] = tuple(OPERATIONAL_SCHEMAS)
) -> DataFrame:
    """Build raw records directly from stored messages, using the arrival time as the load time."""
    records = images(messages, [TOPIC_PREFIX + table for table in tables])
    return records.withColumns(
        {
            "origin": lit(FEED),
            "loaded_at": col("arrived_at"),
            "load_date": to_date("arrived_at"),
        }
    )
