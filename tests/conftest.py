import os
import tempfile

import pytest

from skyledger.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="skyledger-test-")
    session = build_session("local[4]", 8, checkpoint_dir=ckpt, driver_memory="8g")
    yield session
    session.stop()


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path)
