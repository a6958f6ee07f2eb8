"""Shared fixtures: one local Spark session for the whole test run, and the
folder holding the sf0.001, sf0.01 and sf0.1 tables (TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from memberflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="memberflow-tests-")
    session = build_session("local[4]", "memberflow-tests", shuffle_partitions=4, conf={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="memberflow-case-")


@pytest.fixture(autouse=True)
def release_cache(request):
    """Drop data persisted by the jobs of one test before the next one."""
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").catalog.clearCache()
