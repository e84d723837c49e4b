import os

import pytest

from hearth.session import build_session


def data_root() -> str:
    """Folder holding the sample table sets (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "hearth-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")
