"""Test session: local Spark with its checkpoint and warehouse folders in a fresh
temporary folder, and the data folders from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import pytest

from tableworks.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tableworks-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "tableworks-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
        "spark.sql.streaming.checkpointFileManagerClass":
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Use the shared checkpoint folder the deployment names; only when none is
    # configured take a fresh one of our own.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
