import os
import tempfile

import pytest

from diamondmart.session import build_session


def data_dir(name: str) -> str:
    """A folder of feed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="diamondmart-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="diamondmart-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
