import os
import tempfile

import pytest

from florin.session import build_session


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="florin-test-shared-")
    session = build_session("local[4]", "florin-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": shared})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf01():
    return data_root("sf0.1")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")
