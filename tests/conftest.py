"""Fixtures for the shared Spark session and the sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyard.session import session_options
from tests.building import TINY_THRESHOLDS

pytest.register_assert_rewrite("tests.comparing")

# The tests run thousands of tiny jobs, so these options minimize per-job overhead.
SESSION_OPTIONS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn600m",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.maxPlanStringLength": "100000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = SESSION_OPTIONS | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    with SparkSession.builder.master("local[*]").config(
        map=options
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def tiny_thresholds(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so a few dozen rows exercise the code paths for large, skewed input."""
    with session_options(spark, TINY_THRESHOLDS):
        yield


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")
