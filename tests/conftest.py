"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from firesieve.session import build_session


# Spark hands timestamps to Python as naive local times; the cases compare
# them with UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "firesieve-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="firesieve-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="firesieve-case-")
