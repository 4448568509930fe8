"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from choicespark.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "3g",
            # These settings reduce per-job overhead, which dominates runtime on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Avoid truncating paths in query plans, because some tests assert on them.
            "spark.sql.maxMetadataStringLength": "400",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
