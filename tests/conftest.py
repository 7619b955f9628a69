"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live below the folder named by the TEST_DATA_DIR environment variable (it holds
sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from eventlens.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir() -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return base


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "eventlens-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
