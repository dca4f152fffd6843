import os
import tempfile

import pytest

from fieldbook.session import checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="fieldbook-tests")
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="fieldbook-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_root):
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="fieldbook-out-")
