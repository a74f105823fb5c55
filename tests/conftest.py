import os
import shutil
import sys
import tempfile
import time
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The sf0.01 tables."""
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The sf0.001 tables."""
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from tillhouse.session import build_session

    scratch = tempfile.mkdtemp(prefix="tillhouse-tests-")
    session = build_session(
        "tillhouse-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)
