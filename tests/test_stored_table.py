from datetime import date
from pathlib import Path

import pytest

from counthouse import StoredTable
from counthouse.operators.upsert import delete_insert, merge
from tests.builders import make_df, collect_sorted_rows
from tests.failures import stopped_before_publishing

SCHEMA = "day date, id bigint, value string"
KEY = ["day", "id"]
APRIL, MAY = date(2025, 4, 30), date(2025, 5, 31)
INITIAL_ROWS = [
    (None, 9, "undated"),
    (APRIL, 1, "a"),
    (MAY, None, "no id"),
    (MAY, 1, "b"),
    (MAY, 2, "c"),
]


@pytest.fixture(params=[["day"], []], ids=["partitioned", "unpartitioned"])
def table(request, spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, tmp_path / "table", request.param)
    stored_table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS))
    return stored_table


def test_read_raises_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(make_df(spark, SCHEMA, []))
    assert table.read().dtypes == [
        ("day", "date"),
        ("id", "bigint"),
        ("value", "string"),
    ]
    assert table.read().isEmpty()


def test_existing_reads_keep_their_snapshot_and_new_reads_see_latest_version(
    spark, table
):
    reader = StoredTable(spark, table.path, table.partition_by)
    snapshot_df = reader.read()
    table.overwrite(make_df(spark, SCHEMA, [(MAY, 5, "new")]), notes={"run": 2})
    table.append(make_df(spark, SCHEMA, [(MAY, 6, "newer")]))

    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert collect_sorted_rows(reader.read()) == [(MAY, 5, "new"), (MAY, 6, "newer")]
    assert reader.notes == {"run": 2}


def test_partition_values_support_special_path_characters(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["value"])
    df = make_df(spark, SCHEMA, [(MAY, 1, "a/b=c 50%"), (MAY, 2, "plain")])
    table.overwrite(df)
    assert table.partitions() == table.partitions_of(df)
    assert collect_sorted_rows(table.read({("a/b=c 50%",)})) == [(MAY, 1, "a/b=c 50%")]


def test_delete_insert_handles_duplicate_missing_and_null_keys(spark, table):
    delete_insert(
        table,
        make_df(spark, SCHEMA, [(MAY, 1, "x"), (MAY, 1, "x"), (MAY, None, "y")]),
        KEY,
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 9, "undated"),
        (APRIL, 1, "a"),
        (MAY, None, "no id"),
        (MAY, None, "y"),
        (MAY, 1, "x"),
        (MAY, 1, "x"),
        (MAY, 2, "c"),
    ]


def test_merge_applies_upserts_and_deletes_idempotently(spark, table):
    upserts_df = make_df(spark, SCHEMA, [(MAY, 1, "x"), (MAY, 3, "y"), (None, 9, "z")])
    deletes_df = make_df(spark, SCHEMA, [(APRIL, 1, None), (MAY, 77, None)])
    for _ in range(2):
        merge(table, upserts_df, KEY, deletes_df)
        assert collect_sorted_rows(table.read()) == [
            (None, 9, "z"),
            (MAY, None, "no id"),
            (MAY, 1, "x"),
            (MAY, 2, "c"),
            (MAY, 3, "y"),
        ]


def test_merge_rejects_duplicate_keys(spark, table):
    with pytest.raises(ValueError, match="repeated"):
        merge(table, make_df(spark, SCHEMA, [(MAY, 1, "x"), (MAY, 1, "y")]), KEY)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_failure_before_commit_leaves_table_unchanged(spark, table):
    with stopped_before_publishing(table):
        delete_insert(table, make_df(spark, SCHEMA, [(MAY, 1, "x")]), KEY)

    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    orphan_folders = table.unused_folders()
    assert orphan_folders and all(Path(folder).is_dir() for folder in orphan_folders)
    assert not [
        file
        for file in table.read().inputFiles()
        for folder in orphan_folders
        if folder in file
    ]


def test_unaffected_partitions_are_not_rewritten(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["day"])
    table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS))
    april_files = table.read({("2025-04-30",)}).inputFiles()
    delete_insert(table, make_df(spark, SCHEMA, [(MAY, 1, "x")]), KEY)
    assert april_files and set(april_files) < set(table.read().inputFiles())


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["day"])
    for batch_id, day in enumerate([APRIL, APRIL, MAY, MAY, MAY]):
        table.append(
            make_df(spark, SCHEMA, [(day, batch_id, "x")]), notes={"batch": batch_id}
        )
    before = collect_sorted_rows(table.read())
    table.consolidate(most_folders=2)
    assert (
        collect_sorted_rows(table.read()),
        len(table.read().inputFiles()),
        table.notes,
    ) == (before, 3, {"batch": 4})
