import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderloom.plans.skew import HOT_KEY_ROWS_SETTING
from orderloom.session import build_session
from orderloom.sources.scans import BATCH_BYTES_SETTING
from tests.awkward import make_edge_case_tables
from tests.support import settings, write_tables

# The JVM's optimising JIT compiler costs more than it saves on hundreds of short queries.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Reduce per-query overhead: skip checksum files, shorten plan strings and share generated code.
FAST_TEST_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "orderloom tests",
        {
            **FAST_TEST_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the shared sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables, three files each, and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write all tables with no rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def strained(spark) -> Iterator[SparkSession]:
    """Yield a session that exercises large-scale code paths on small data, in an unusual time zone.

    The hot-key threshold is low, each streaming input file is its own micro-batch, and automatic
    broadcast joins are disabled.
    """
    overrides = {
        HOT_KEY_ROWS_SETTING: "12",
        BATCH_BYTES_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with settings(spark, overrides):
        yield spark
