"""Shared fixtures: a local Spark session, data directories, and settings to force skew handling."""

import os
from pathlib import Path

import pytest

from spendwatch.session import get_local_session, overridden
from spendwatch.sources.store import Store
from tests.support import LARGE_INPUT_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_local_session(cores=4, partitions=3, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "split"])
def either_plan(request):
    """Run a test twice: once with the small-input query plans, once with the large-input ones."""
    if request.param == "split":
        request.getfixturevalue("as_if_huge")
    return request.param


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
