"""Shared fixtures: one local Spark session for the test run and the folder of test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", "strata-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
