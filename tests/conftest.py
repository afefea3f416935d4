"""Shared fixtures: one local Spark session and the folder of bundled tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from clicktrail.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="clicktrail-test-checkpoints-")
    session = build_session(
        app_name="clicktrail-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
