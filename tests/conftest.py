import os
import tempfile

import pytest

from tierlake.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    """Folder of one scale of the exported tables (TEST_DATA_DIR/<sf>)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    conf = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tierlake-tests-")
    s = build_session(app="tierlake-tests", master="local[4]", shuffle_partitions=4, conf=conf)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
