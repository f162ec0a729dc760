"""Shared Spark session and snapshot fixtures."""

from __future__ import annotations

import os

import pytest

from tests.snapshots import small_tables, write_snapshot
from wardline.session import build_session
from wardline.sources.parquet import Snapshot
from wardline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset and daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled(configure):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(request):
    """Run a test with and without automatic broadcast joins."""
    if request.param == "shuffled":
        request.getfixturevalue("shuffled")


@pytest.fixture(scope="session")
def data_folder():
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("small"), small_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small(spark, small_folder):
    return Snapshot(spark, small_folder)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
