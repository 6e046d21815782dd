"""Shared fixtures for the Spark session, sample data and generated test tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from haulscope.session import ROWS_PER_SLICE, build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")

# Short test runs do not benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        # An unusual UTC offset exposes jobs that assume the session time zone is UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # A small slice size lets small tables exercise the hot-key code paths.
        ROWS_PER_SLICE: "40",
    }
    session = build_session("haulscope-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with frequent ties, boundary values and malformed data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
