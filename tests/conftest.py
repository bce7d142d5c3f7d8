import os
import tempfile

import pytest

from shiprisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("shiprisk-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiprisk-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="shiprisk-out-")
