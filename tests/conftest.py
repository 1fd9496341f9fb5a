"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` is named by the
``TEST_DATA_DIR`` environment variable; tests that need it skip without it.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from candlelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="candlelake-tests-")
    session = build_session(
        "local[4]",
        "candlelake-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """The smallest sample folder."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def lake(tmp_path) -> str:
    """A fresh folder for the tables one test writes."""
    return str(tmp_path / "lake")
