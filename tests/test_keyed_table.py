import random
from datetime import timedelta
from pathlib import Path

import pytest

from counthouse import StoredTable
from counthouse.sources.keyed_table import KeyedTable
from tests.builders import make_df, collect_sorted_rows

SCHEMA = "part int, id bigint, value int"


@pytest.mark.parametrize("most_share", [0, 1000], ids=["folded", "joined"])
def test_upserts_and_deletes_match_reference_dict_before_and_after_compaction(
    spark, tmp_path, most_share
):
    table, expected, rng = (
        KeyedTable(spark, tmp_path, ["id"], ["part"]),
        {},
        random.Random(0),
    )
    keys = [(part, id_) for part in (None, 1) for id_ in (None, 1, 2, 3)]
    for step in range(6):
        deleted_keys, upserted_keys = rng.sample(keys, 3), rng.sample(keys, 3)
        table.upsert(
            *(
                make_df(spark, SCHEMA, [(*key, step) for key in batch_keys])
                for batch_keys in (upserted_keys, deleted_keys)
            )
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, step)
        if step % 3 == 0:
            table.consolidate(most_folders=1, most_share=most_share)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_df(spark, SCHEMA, [(*k, v) for k, v in expected.items()])
        )


def test_compaction_rewrites_base_only_for_large_deltas(spark, tmp_path):
    def make_batch(num_rows: int, seed: int):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "id", f"xxhash64(id, {seed}) AS value"
        )

    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(make_batch(50_000, 0))
    (base_file,) = table.read().inputFiles()
    for seed in (1, 2, 3):
        table.upsert(make_batch(10, seed))
    table.consolidate(most_folders=2)
    assert (
        base_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )

    table.upsert(make_batch(30_000, 4))
    table.consolidate()
    (compacted_dir,) = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert not base_file.startswith(compacted_dir)
    assert table.read().count() == 50_000


def test_expire_removes_only_superseded_writes_from_current_process(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["part"])
    other_run_dir = tmp_path / "data" / "write_id=w-earlier" / "part=1"
    other_run_dir.mkdir(parents=True)
    table.overwrite(make_df(spark, SCHEMA, [(1, 1, 1)]))
    table.overwrite(make_df(spark, SCHEMA, [(1, 1, 2), (2, 2, 2)]))
    table.publish(replacing={("1",)})

    table.expire(unused_for=timedelta(hours=1))
    assert len(table.unused_folders()) == 3
    table.expire()
    assert len(table.unused_folders()) == 2 and other_run_dir in map(
        Path, table.unused_folders()
    )
    assert collect_sorted_rows(table.read()) == [(2, 2, 2)]


def test_finds_latest_version_when_older_versions_are_missing(spark, tmp_path):
    StoredTable(spark, tmp_path).overwrite(make_df(spark, SCHEMA, [(1, 1, 1)]))
    latest_version_path = tmp_path / "versions" / "0000041" / "999.json"
    latest_version_path.parent.mkdir()
    first_version_json = (tmp_path / "versions" / "0000000" / "001.json").read_text()
    latest_version_path.write_text(
        first_version_json.replace('"number": 1', '"number": 41999')
    )

    StoredTable(spark, tmp_path).publish(notes={"run": 7})
    assert (tmp_path / "versions" / "0000042" / "000.json").exists()
    assert StoredTable(spark, tmp_path).notes == {"run": 7}
