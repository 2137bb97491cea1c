"""Shared fixtures for the Spark session and the test data directories."""

import contextlib
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from creditloom.runtime import CHECKPOINT_SETTING, build_session
from creditloom.sources.outputs import OutputFolder
from tests.building import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session configured to expose assumptions about the environment.

    It starts in an empty directory so that, as on a cluster, Python workers cannot import the
    package. The session time zone is far from UTC.
    """
    working_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        CHECKPOINT_SETTING: str(working_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.log.level": "OFF",
    }
    with contextlib.chdir(working_dir):
        session = build_session("local[4]", spark_conf)
    yield session
    session.stop()


def get_source_data_dir(scale_factor: str) -> str:
    """Return the source table directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Source tables with 1,000 borrowers."""
    return get_source_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Source tables with 10,000 borrowers."""
    return get_source_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Source tables with 100,000 borrowers."""
    return get_source_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Source tables with nulls, ties, duplicates and boundary values, skewed to one borrower."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_dirty_tables())


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> OutputFolder:
    """A job output directory that does not exist yet."""
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
