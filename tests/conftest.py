"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from carryover.runtime import build_session
from tests.tables import write_perturbed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Australia/Melbourne",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_data(data_root, tmp_path_factory):
    """Write sample data with extra nulls, duplicates, orphan keys and spelling variants."""
    return write_perturbed_tables(
        data_root / "sf0.01", tmp_path_factory.mktemp("rough"), seed=7
    )


@pytest.fixture
def session_conf(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(session_conf):
    """Disable AQE partition coalescing so that small datasets still span partition boundaries."""
    session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
