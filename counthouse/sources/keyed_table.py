"""Merge-on-read tables whose upserts write only the changed rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from counthouse.operators.latest import first_per_key
from counthouse.operators.union import union_all
from counthouse.sources.stored_table import (
    MAX_FOLDERS,
    StagedWrite,
    Notes,
    Partition,
    StoredTable,
)

WRITTEN_IN = "_written_in"
IS_DELETE = "_is_delete"
MAX_PATCH_RATIO = 0.25


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key and partition. Changes are appended as patches.

    A partition's first folder is its base, and reads return the latest row per key. `consolidate`
    compacts patches into the base once they exceed a fraction of its size, so the amortized write
    cost per changed row is constant regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, sort_by=keys)
        self.keys = [*partition_by, *keys]

    def upsert(
        self,
        df: DataFrame,
        deletes_df: DataFrame | None = None,
        notes: Notes | None = None,
    ) -> None:
        """Delete the keys in `deletes_df`, then upsert `df`, which must not contain duplicate keys."""
        patch_df = df.withColumn(IS_DELETE, lit(False))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self.keys, lit(True).alias(IS_DELETE))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(patch_df, notes)

    def draft(self, df: DataFrame, rebalance: bool = True) -> StagedWrite:
        if IS_DELETE not in df.columns:
            df = df.withColumn(IS_DELETE, lit(False))
        return super().draft(
            df.withColumn(WRITTEN_IN, lit(self._current().number)), rebalance
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows. Only patches are deduplicated; unpatched partitions are scanned directly."""
        version = self._written()
        folder_groups = version.folders_by_partition(partitions).values()
        unpatched_folders = [base for base, *patches in folder_groups if not patches]
        dfs = [self._scan(version.columns, unpatched_folders)]
        if patch_folders := [
            patch for _, *patches in folder_groups for patch in patches
        ]:
            base_df = self._scan(
                version.columns, [base for base, *patches in folder_groups if patches]
            )
            patches_df = self._scan(version.columns, patch_folders)
            join_condition = [
                base_df[key].eqNullSafe(patches_df[key]) for key in self.keys
            ]
            dfs += [
                base_df.join(patches_df, join_condition, "left_anti"),
                self._newest(patches_df),
            ]
        return union_all(dfs).where(~col(IS_DELETE)).drop(WRITTEN_IN, IS_DELETE)

    def consolidate(
        self, most_folders: int = MAX_FOLDERS, most_share: float = MAX_PATCH_RATIO
    ) -> None:
        """Compact large patches into their base, and merge numerous small ones without rewriting it."""
        version = self._current()
        partitions_to_rewrite = set()
        patches_to_merge = []
        for partition, (base, *patches) in version.folders_by_partition().items():
            if patches and sum(
                map(self._data.size, patches)
            ) > most_share * self._data.size(base):
                partitions_to_rewrite.add(partition)
            elif len(patches) > most_folders:
                patches_to_merge += patches
        if partitions_to_rewrite:
            self.publish(
                self.draft(self.read(partitions_to_rewrite)),
                replacing=partitions_to_rewrite,
            )
        if patches_to_merge:
            self.publish(
                self.draft(self._newest(self._scan(version.columns, patches_to_merge))),
                dropping=patches_to_merge,
            )

    def _newest(self, patches_df: DataFrame) -> DataFrame:
        return first_per_key(patches_df, self.keys, [desc(WRITTEN_IN), IS_DELETE])
