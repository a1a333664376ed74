import os
import tempfile

import pytest

from docsentinel.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="docsentinel-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="docsentinel-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
