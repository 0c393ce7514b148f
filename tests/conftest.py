import os
import tempfile

import pytest

from chainstat.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on a local session; it gets its own checkpoint folder only if none is configured.
    session = build_session("local[4]", app_name="chainstat-tests", shuffle_partitions=4)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainstat-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir(tmp_path):
    return str(tmp_path)
