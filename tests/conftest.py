import os
import tempfile

import pytest

from pitwall.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.ui.showConsoleProgress": "false"})
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pitwall-case-")
