"""Shared test setup: one local session, a scratch checkpoint folder, the sample tables."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pytest

from riskloom.session import build_session

# Collected timestamps are rendered in the Python process's zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch + "/checkpoints", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")
