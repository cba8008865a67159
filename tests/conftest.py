"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from posledger.session import build_session

    work = tempfile.mkdtemp(prefix="posledger-tests-")
    session = build_session("local[8]", "posledger-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.sql.warehouse.dir": f"{work}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """The smallest generated scale."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


@pytest.fixture()
def work_dir(tmp_path) -> str:
    return str(tmp_path)
