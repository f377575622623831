from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from counthouse import Sources
from counthouse.sources.jdbc import JdbcReader
from counthouse.sources.kafka import to_feed_messages
from counthouse.sources.schemas import LOOKUP_SCHEMAS, MESSAGE_SCHEMA
from counthouse.workspace import (
    IterationCheckpointer,
    materialize,
    get_shared_folder,
    short_lived_work,
)
from tests.builders import make_arrow_table, at, make_df, collect_sorted_rows


def test_source_path_can_be_overridden(spark, tmp_path, awkward_bank):
    networks_path = tmp_path / "networks.parquet"
    pq.write_table(
        make_arrow_table(LOOKUP_SCHEMAS["l_rede"], [{"c_rede": 9, "d_rede": "Online"}]),
        networks_path,
    )
    sources = Sources(
        spark,
        awkward_bank,
        {"l_rede": str(networks_path), "operacoes_credito_cp_histo": "/loans/"},
    )
    assert collect_sorted_rows(sources.lookup("l_rede")) == [(9, "Online")]
    assert sources.path("operacoes_credito_cp_global_histo") == "/loans"


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    timestamp = at("2025-04-01")
    records = [
        ("t", 0, 7, timestamp, b"k", "é".encode()),
        ("t", 1, 7, timestamp, None, None),
        ("u", 0, 7, timestamp, None, None),
    ]
    messages_df = to_feed_messages(make_df(spark, schema, records), ["t", "u"])
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert collect_sorted_rows(messages_df) == [
        (7, "t", timestamp, "k", "é"),
        (2**45 + 7, "t", timestamp, None, None),
        (2**58 + 7, "u", timestamp, None, None),
    ]


def test_jdbc_read_is_partitioned_by_id_range():
    session = MagicMock()
    session.read.jdbc.return_value.first.return_value = (5, 900)
    # The URL and password are dummy values.
    reader = JdbcReader(
        session,
        "jdbc:postgresql://db.test/bank",
        {"password": "made-up"},
        connections=4,
    )
    reader.operational("accounts")

    jdbc_kwargs = session.read.jdbc.call_args.kwargs
    assert (
        jdbc_kwargs.items()
        >= {
            "column": "id",
            "lowerBound": 5,
            "upperBound": 900,
            "numPartitions": 4,
        }.items()
    )
    assert "balance decimal(18,2)" in jdbc_kwargs["properties"]["customSchema"]
    assert "made-up" not in repr(reader)


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_work_cleans_up_only_tables_created_in_scope(spark):
    def materialize_temp_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = materialize_temp_file()
    with short_lived_work():
        scoped_file = materialize_temp_file()
        assert scoped_file.exists()
    assert (
        existing_file.exists(),
        scoped_file.exists(),
        materialize_temp_file().exists(),
    ) == (True, False, True)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpoint = IterationCheckpointer()
    first_df = checkpoint(spark.range(1, numPartitions=1))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df = checkpoint(first_df.selectExpr("id + 1 AS id"))
    assert not first_file.exists() and collect_sorted_rows(second_df) == [(1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"

    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
