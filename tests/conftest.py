import os
import shutil
import tempfile

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from kardia.session import build_session

    ck = tempfile.mkdtemp(prefix="kardia-test-")
    s = build_session("local[4]", shuffle_partitions=8, app="kardia-tests")
    # A session-wide shared folder for the jobs' outputs; only set when absent.
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(ck)
    yield s
    shutil.rmtree(ck, ignore_errors=True)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
