import os
import tempfile

import pytest

from clickyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="clickyard-test-")
    session = build_session("local[4]", "clickyard-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work + "/checkpoints",
        "spark.sql.warehouse.dir": work + "/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clickyard-scratch-")
