"""Shared fixtures: one local Spark session and the folders of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from table_checks import data_dir

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = build_session("local[4]", "strata-tests", 8, {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")
