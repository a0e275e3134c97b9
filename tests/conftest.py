import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("ckpt"))
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": ckpt,
                                        "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")
