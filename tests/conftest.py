import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from counthouse import build_session
from tests.awkward_bank import EdgeCaseBankGenerator
from tests.builders import SKEW_SETTINGS, write_bank

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "counthouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Retaining query plans for thousands of small jobs would exhaust the heap.
            "spark.sql.ui.retainedExecutions": "10",
        },
    )


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_groups_are_hot(set_conf) -> None:
    for name, value in SKEW_SETTINGS.items():
        set_conf(name, value)


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_bank(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseBankGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_bank(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_bank(data_root) -> str:
    return str(data_root / "sf0.1")
