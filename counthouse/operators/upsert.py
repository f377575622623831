"""Upserts and deletes by key on stored tables. Only the partitions affected by a batch are rewritten.

A table's partition columns must be determined by the key, so a key never moves between partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from counthouse.operators.checks import find_duplicate_keys
from counthouse.operators.skew import join_lookup
from counthouse.sources.stored_table import StagedWrite, Notes, StoredTable


def delete_insert(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    notes: Notes | None = None,
) -> None:
    """Delete existing rows whose key occurs in the batch, then insert the whole batch.

    Rows with duplicate keys are all inserted, keys absent from the batch are left unchanged, and
    keys containing a null delete nothing.
    """
    staged = table.draft(batch)
    _replace_matching_rows(
        table, staged, table.read_draft(staged).dropna(subset=list(keys)), keys, notes
    )


def merge(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
    notes: Notes | None = None,
) -> None:
    """Delete the keys in `deletes`, then upsert the batch.

    Key matching is null-safe. A batch with duplicate keys is ambiguous and raises ValueError.
    """
    staged = table.draft(batch)
    changes = table.read_draft(staged)
    if duplicate := find_duplicate_keys(changes, keys).head():
        raise ValueError(
            f"Cannot merge into {table.path}: a key is repeated, {duplicate}"
        )
    if deletes is not None:
        changes = changes.unionByName(deletes, allowMissingColumns=True)
    _replace_matching_rows(table, staged, changes, keys, notes)


def _replace_matching_rows(
    table: StoredTable,
    staged: StagedWrite,
    changes: DataFrame,
    keys: Sequence[str],
    notes: Notes | None,
) -> None:
    """Commit a staged write, replacing the existing rows that share a key with `changes`."""
    existing_partitions = table.partitions()
    affected_partitions = (
        existing_partitions & table.partitions_of(changes)
        if existing_partitions
        else set()
    )
    if not affected_partitions:
        table.publish(staged, notes=notes)
        return
    join_key = struct(*keys).alias("_key")
    changed_keys = changes.select(join_key).distinct()
    unchanged_df = join_lookup(
        table.read(affected_partitions).select("*", join_key),
        changed_keys,
        "_key",
        "left_anti",
    )
    table.publish(
        staged,
        table.draft(unchanged_df.drop("_key")),
        replacing=affected_partitions,
        notes=notes,
    )
