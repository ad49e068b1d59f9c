"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ebbtide.session import build_session
from tests.odd_shop import write_edge_case_shop
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark():
    """A local session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "ebbtide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Plan the test's queries as if their inputs were large."""
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Path to the sample shop dataset with about 2,000 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small shop dataset that covers edge cases."""
    folder = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_shop(folder)
    return str(folder)
