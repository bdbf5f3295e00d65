"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.tables import create_small_dataframe
from tests.extracts import generate_dirty_extracts, write_extracts
from tests.running import LARGE_DATA_SETTINGS, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic extracts, large enough for the models to learn the underlying patterns."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Directory of small, dirty extracts in which one hot key accounts for a third of each large table."""
    return write_extracts(
        tmp_path_factory.mktemp("rough extracts"), **generate_dirty_extracts()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "rough_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, dirty and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Make Spark plan queries on small tables as if the tables were large."""
    configure(LARGE_DATA_SETTINGS)
