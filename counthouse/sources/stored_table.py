"""Versioned Parquet tables with atomic commits."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from time import monotonic
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from counthouse.sources.folder import Folder, ManagedFolder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS = 200

type Partition = tuple[str | None, ...]
type Notes = Mapping[str, Any]


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version: its schema, data folders and job progress metadata (`notes`)."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders_by_partition(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, list[str]]:
        """Group folders by partition in commit order, optionally limited to `partitions`."""
        grouped = defaultdict(list)
        for name in self.folders:
            grouped[_parse_partition(name)].append(name)
        return {
            partition: names
            for partition, names in grouped.items()
            if partitions is None or partition in partitions
        }


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a table's folder but not yet committed or visible to readers."""

    schema: StructType
    folders: list[str]


@dataclass
class _TrackedWrite:
    folder: ManagedFolder
    unused_since: float | None = None


# Writes made by this process, keyed by table path. A process may delete only its own writes.
_tracked_writes: dict[str, list[_TrackedWrite]] = defaultdict(list)


class StoredTable:
    """A partitioned Parquet table with atomic commits, so an interrupted job cannot corrupt it.

    Each change is written to new folders, then committed by writing a small manifest that lists
    the table's folders. Unaffected partitions are not rewritten, and a DataFrame stays pinned to
    the version it was created from. A process can `expire` its own writes; `unused_folders` lists
    what else a retention policy may delete. Concurrent writers are not supported. Files are sorted
    by `sort_by`, so selective filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._seen = TableVersion()

    def _current(self) -> TableVersion:
        version_number = self._seen.number or self._last_listed()
        while self._versions.has(_version_file_path(version_number + 1)):
            version_number += 1
        if version_number != self._seen.number:
            self._seen = TableVersion(
                **json.loads(
                    self._versions.read_text(_version_file_path(version_number))
                )
            )
        return self._seen

    def _last_listed(self) -> int:
        for prefix in reversed(self._versions.find("[0-9]*")):
            if latest_file := self._versions.find_last(f"{prefix}/*.json"):
                return int(prefix + latest_file.removesuffix(".json"))
        return 0

    def _written(self) -> TableVersion:
        if (version := self._current()).schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return version

    def exists(self) -> bool:
        return self._current().number > 0

    @property
    def notes(self) -> Notes:
        return self._current().notes

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`."""
        version = self._written()
        folder_groups = version.folders_by_partition(partitions).values()
        return self._scan(
            version.columns, [name for names in folder_groups for name in names]
        )

    def read_like(
        self, template_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table with the columns of `template_df`; the result is empty if the table does not exist."""
        return (
            self.read(partitions).select(*template_df.columns)
            if self.exists()
            else template_df.limit(0)
        )

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        return self._scan(staged_write.schema, staged_write.folders)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        paths = [f"{self._data.path}/{name}" for name in folders]
        return (
            reader.option("basePath", self._data.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data."""
        return {_parse_partition(name) for name in self._current().folders}

    def partitions_from(self, start_date: date) -> set[Partition]:
        """Return partitions that are null or on or after `start_date`. Requires a single date partition column."""
        return {
            (value,)
            for (value,) in self.partitions()
            if value is None or value >= start_date.isoformat()
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions in `df`. Collects at most one row per partition folder."""
        partition_cols = [col(name).cast("string") for name in self.partition_by]
        return {tuple(row) for row in df.select(*partition_cols).distinct().collect()}

    def draft(self, df: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Stage `df` in a new folder without committing it.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        folder = ManagedFolder(self.spark, self._data.path, "write_id=w")
        _tracked_writes[self.path].append(_TrackedWrite(folder))
        if rebalance and self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.mode("append").partitionBy(*self.partition_by).parquet(folder.path)
        pattern = "/".join(
            [folder.name, *(f"{column}=*" for column in self.partition_by)]
        )
        return StagedWrite(df.schema, self._data.find(pattern))

    def publish(
        self,
        *staged_writes: StagedWrite,
        replacing: Iterable[Partition] = (),
        dropping: Iterable[str] = (),
        notes: Notes | None = None,
    ) -> None:
        """Atomically commit staged writes and `notes`, removing `replacing` partitions and `dropping` folders."""
        current = self._current()
        replaced = set(replacing)
        dropped = set(dropping)
        retained_folders = [
            name
            for name in current.folders
            if _parse_partition(name) not in replaced and name not in dropped
        ]
        version = TableVersion(
            number=current.number + 1,
            schema=(
                staged_writes[0].schema.jsonValue() if staged_writes else current.schema
            ),
            folders=retained_folders
            + [name for write in staged_writes for name in write.folders],
            notes={**current.notes, **(notes or {})},
        )
        self._versions.make(_version_file_path(version.number).partition("/")[0])
        self._versions.write_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._seen = version

    def append(self, df: DataFrame, notes: Notes | None = None) -> None:
        self.publish(self.draft(df), notes=notes)

    def overwrite(self, df: DataFrame, notes: Notes | None = None) -> None:
        self.publish(self.draft(df), replacing=self.partitions(), notes=notes)

    def consolidate(self, most_folders: int = MAX_FOLDERS) -> None:
        """Compact each partition that has accumulated more than `most_folders` folders."""
        partition_folders = self._current().folders_by_partition()
        if fragmented := {
            partition
            for partition, names in partition_folders.items()
            if len(names) > most_folders
        }:
            self.publish(self.draft(self.read(fragmented)), replacing=fragmented)

    def expire(self, unused_for: timedelta = timedelta(0)) -> None:
        """Delete this process's writes that were first found unreferenced at least `unused_for` ago.

        Call only when no write is pending, since staged writes are also unreferenced. Readers of
        older versions must finish within `unused_for`.
        """
        referenced = {name.partition("/")[0] for name in self._current().folders}
        now = monotonic()
        for write in [
            write
            for write in _tracked_writes[self.path]
            if write.folder.name not in referenced
        ]:
            write.unused_since = write.unused_since or now
            if now - write.unused_since >= unused_for.total_seconds():
                write.folder.remove_now()
                _tracked_writes[self.path].remove(write)

    def unused_folders(self) -> list[str]:
        """Return the unreferenced data paths left by earlier versions and interrupted runs."""
        pattern = "/".join(f"{column}=*" for column in ["write_id", *self.partition_by])
        unused = set(self._data.find(pattern)) - set(self._current().folders)
        return [f"{self._data.path}/{name}" for name in sorted(unused)]


def _version_file_path(version_number: int) -> str:
    """Return the manifest path. With 1,000 versions per folder, finding the latest takes two short listings."""
    return f"{version_number // 1000:07d}/{version_number % 1000:03d}.json"


def _parse_partition(folder: str) -> Partition:
    values = [unquote(part.partition("=")[2]) for part in folder.split("/")[1:]]
    return tuple(None if value == NULL_PARTITION else value for value in values)
