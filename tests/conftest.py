"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from bankmart.session import get_session
from tests.builders import write_feeds
from tests.hostile import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries each failed task once, to mimic a cluster."""
    session = get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic feeds, large enough to train and score the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Directory of small fuzzed feeds with many ties, duplicates, nulls and malformed strings."""
    return write_feeds(
        tmp_path_factory.mktemp("hostile"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty feeds."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
