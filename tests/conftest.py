"""Shared fixtures for the local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from fleetglass.session import get_session, temporarily
from tests import generated_tables
from tests.support import LARGE_DATA_CONF

# Retry failed tasks once to mimic a cluster. The other settings reduce the fixed overhead of the
# thousands of tiny jobs and files in these tests.
LOCAL_SESSION = {
    "spark.master": "local[*, 2]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = get_session("fleetglass-tests", {**LOCAL_SESSION, **warehouse_conf})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the paths of the sample dataset and the generated edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=4)
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    generated_tables.write_edge_case_tables(edge_case_dir)
    generated_tables.write_empty_tables(empty_dir)
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return {
        "sample": str(sample_dir),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def as_if_large(spark):
    with temporarily(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    """Parametrize a test over the dataset directories."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return data_dirs[request.param]
