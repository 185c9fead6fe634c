"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from logweir.session import local_session
from tests.odd_tables import TINY_LIMITS, EdgeCaseGenerator, write_tables


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the session time zone, so use one with a half-hour offset and daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recordings():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(recordings):
    return f"{recordings}/sf0.01"


@pytest.fixture
def tiny_limits(spark):
    for name, value in TINY_LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name in TINY_LIMITS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(1).tables())


@pytest.fixture(params=["recorded", "odd"])
def tables(request):
    """Return the recorded data directory, or the edge-case directory with ``TINY_LIMITS`` applied."""
    if request.param == "recorded":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("tiny_limits")
    return request.getfixturevalue("odd_dir")
