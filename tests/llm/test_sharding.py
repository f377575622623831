from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from counthouse.llm.sharding import ShardTable, assign_shards, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_texts_df, with_clashing_columns


def test_shards_own_slots_in_proportion_to_their_weights():
    assert set(Counter(ShardTable.numbered(100).owners).values()) == {655, 656}
    assert Counter(ShardTable.fill({"a": 1, "b": 3}, slots=13).owners) == {
        "a": 4,
        "b": 9,
    }


def test_table_is_independent_of_shard_name_order():
    assert ShardTable.fill("abc", slots=101) == ShardTable.fill("cab", slots=101)


def test_adding_or_removing_shard_reassigns_near_minimal_fraction_of_slots():
    table = ShardTable.numbered(50)
    assert 1 / 51 * 0.99 < table.moved_share(ShardTable.numbered(51)) < 1 / 51 + 0.01
    assert (
        table.moved_share(ShardTable.fill(set(table.owners) - {"shard-00007"}))
        < 1 / 50 + 0.01
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 91), ("ab", 1), ("", 7), ("abc", 2), ({"a": 0}, 7)]
)
def test_rejects_invalid_table_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_assigns_rows_to_shards_by_hash_slot_without_shuffle(spark, capsys):
    table = ShardTable.numbered(7, slots=101)
    sharded_df = assign_shards(spark.range(2000).toDF("doc_id"), table)
    hashed_rows = collect_sorted_rows(
        sharded_df, xxhash64(col("doc_id").cast("string")), "shard"
    )
    assert len(hashed_rows) == 2000 and all(
        shard == table.owners[key_hash % 101] for key_hash, shard in hashed_rows
    )
    sharded_df.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 200_000)]
    documents_df = with_clashing_columns(make_texts_df(spark, rows)).withColumn(
        "shard", lit("old")
    )
    write_shards(
        documents_df, ShardTable.fill("abc", slots=101), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        documents_df.drop("shard")
    )
    assignments = set(collect_sorted_rows(written_df, "doc_id", "shard"))
    assert len(assignments) == 3 and {shard for _, shard in assignments} <= set("abc")


def test_handles_empty_input(spark):
    assert assign_shards(
        make_texts_df(spark, []), ShardTable.fill("a", slots=2)
    ).isEmpty()
