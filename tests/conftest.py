import os
import tempfile

import pytest

from gridledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="gridledger-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="gridledger-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
