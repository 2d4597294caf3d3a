"""Shared fixtures: one local Spark session, test data folders and an oracle runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from aerolake.session import build_session


def data_dir(sf: str) -> str:
    """The test tables of one scale; TEST_DATA_DIR names the folder holding them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="aerolake-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")
