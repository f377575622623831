"""Daily SCD Type 2 account snapshot, maintained from the message stream instead of the raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date

from counthouse.functions.dates import start_of_day, next_midnight
from counthouse.operators.latest import greatest_per_key
from counthouse.operators.versions import build_versions
from counthouse.plans.feed.raw import build_raw_from_feed
from counthouse.plans.warehouse.snapshots import sightings
from counthouse.plans.warehouse.staging import ACCOUNTS
from counthouse.sources.keyed_table import KeyedTable
from counthouse.streaming.job import MicroBatch, StreamJob

VERSION_KEY = (ACCOUNTS.key, "valid_from")


class AccountSnapshots(StreamJob):
    """Builds the same versions as a daily midnight snapshot, regardless of micro-batch boundaries.

    Each batch rebuilds the history of its accounts from the earliest snapshot its messages affect.
    That is normally the next midnight, so closed versions are not read. The rebuild reads from
    `staged`, which holds the latest record per account as of each midnight.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.staged = self._keyed_table("staged", "closed_on", keys=VERSION_KEY)
        self.snapshot = self._keyed_table("snapshot", "closed_on", keys=VERSION_KEY)

    def select(self, stream_df: DataFrame) -> DataFrame:
        records_df = ACCOUNTS.records(build_raw_from_feed(stream_df, [ACCOUNTS.table]))
        return records_df.where(isnotnull(ACCOUNTS.key))

    def condense(self, df: DataFrame) -> DataFrame:
        return sightings(ACCOUNTS, df, next_midnight("arrived_at"))

    def apply(self, batch: MicroBatch) -> None:
        start_date = batch.rows.agg(to_date(F.min("valid_from"))).first()[0] or date.max
        if batch.is_new_to(self.staged):
            self._restage(batch, start_date)
        if batch.is_new_to(self.snapshot):
            self._replay(batch, start_date)

    def _restage(self, batch: MicroBatch, start_date: date) -> None:
        existing_df = _get_versions_to_rebuild(self.staged, batch, start_date)
        combined_df = batch.rows.unionByName(existing_df.select(*batch.rows.columns))
        latest_df = greatest_per_key(combined_df, VERSION_KEY, ["precedence"])
        self.staged.upsert(
            _with_closed_date(build_versions(latest_df, ACCOUNTS.key, ["precedence"])),
            existing_df,
            batch.notes,
        )

    def _replay(self, batch: MicroBatch, start_date: date) -> None:
        existing_df = _get_versions_to_rebuild(self.snapshot, batch, start_date)
        is_replayed = col("valid_from") >= start_of_day(start_date)
        columns = [*ACCOUNTS.columns, "valid_from"]
        baseline_df = existing_df.where(~is_replayed).select(*columns)
        replayed_df = (
            _get_versions_to_rebuild(self.staged, batch, start_date)
            .where(is_replayed)
            .select(*columns)
        )
        # Staging has already selected the record for each snapshot, so later snapshots take precedence.
        combined_df = baseline_df.unionByName(replayed_df).withColumn(
            "precedence", col("valid_from")
        )
        versions_df = build_versions(combined_df, ACCOUNTS.key, ACCOUNTS.tracked).drop(
            "precedence"
        )
        self.snapshot.upsert(_with_closed_date(versions_df), existing_df, batch.notes)

    def result(self) -> DataFrame:
        key_col, *value_cols = ACCOUNTS.columns
        versions_df = self.snapshot.read()
        return versions_df.select(
            key_col, "valid_from", *value_cols, "valid_to", "updated_at", "scd_id"
        )


def _get_versions_to_rebuild(
    table: KeyedTable, batch: MicroBatch, start_date: date
) -> DataFrame:
    """Return the stored versions of the batch's accounts that were not closed before `start_date`."""
    if not table.exists():
        return batch.rows.limit(0).withColumn("closed_on", lit(None).cast("date"))
    return batch.related(table.read(table.partitions_from(start_date)), ACCOUNTS.key)


def _with_closed_date(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn("closed_on", to_date("valid_to"))
