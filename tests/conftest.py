"""Shared fixtures for the Spark session, stores and datasets."""

import pytest

from shardmill import Store, build_session
from tests.odd_dataset import generate_edge_case_tables, write_dataset
from tests.support import LARGE_DATA_SETTINGS, get_sample_dataset_path, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "2",
            # Results must not depend on the time zone, so use one with a UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test on both the small-data (broadcast) and large-data (split) code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def sample():
    return get_sample_dataset_path("sf0.01")


@pytest.fixture(params=["odd_dataset", "sample"])
def any_dataset(request):
    """Run a test on both the edge-case dataset and a sample dataset."""
    return request.getfixturevalue(request.param)
