"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from peerbench.session import get_session
from peerbench.sources.store import Store
from tests.messy import make_messy_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of a test."""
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


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})
