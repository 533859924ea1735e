import os

import pytest

from veracity.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("veracity-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
