import os
from pathlib import Path

import pytest

from tidewater.session import build_session


def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables (no default on purpose)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    session = build_session("tidewater-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work / "checkpoints"),
        "spark.sql.warehouse.dir": str(work / "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return str(data_dir() / "odd")
