"""Shared fixtures: one local Spark session and the data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickyard.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="tickyard-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickyard-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
