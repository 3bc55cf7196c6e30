"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tests.made_up import write_dataset
from wakeline.session import build_session

pytest.register_assert_rewrite("tests.comparison")


def get_test_data_path(name: str) -> str:
    """Return the path of a dataset directory under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving time. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Generated code runs only briefly in tests, so higher JIT tiers just add compilation time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("wakeline tests", settings=spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """A dataset with three weeks of traffic from about 140 vessels."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """A dataset large enough to evaluate a model on held-out vessels."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """A synthetic dataset with edge-case values and positions."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    """Parametrize a test over the small, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
