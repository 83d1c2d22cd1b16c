"""Shared test fixtures: a local Spark session and the test datasets."""

from __future__ import annotations

from functools import cache, partial

import pytest

from tests.awkward import EdgeCaseTableGenerator, write_tables
from tests.support import data_dir
from trialmill.session import build_session, small_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time, since no result may depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def target(tmp_path):
    """Return a temporary path for a table store."""
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def folder(tmp_path_factory):
    """Return a path resolver for datasets: ``awkward``, ``empty``, or a supplied one such as ``sf0.01``."""

    @cache
    def resolve_path(name):
        if name not in ("awkward", "empty"):
            return data_dir(name)
        return write_tables(
            tmp_path_factory.mktemp(name),
            EdgeCaseTableGenerator(1).tables() if name == "awkward" else {},
        )

    return resolve_path
