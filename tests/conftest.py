import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rentlake.operators.sizing import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from rentlake.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")

# Tests run many tiny jobs, so startup time matters more than peak throughput.
_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[6]", _SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest dataset, unless overridden by `TEST_SCALE`."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough for model training, unless overridden by `TEST_SCALE`."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs: skew handling, multiple partitions and no broadcast joins."""
    settings = {
        MAX_GROUP_ROWS: "6",
        MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", scale)
    )
