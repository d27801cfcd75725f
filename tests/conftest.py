import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from salespark.session import build_session
    session = build_session("salespark-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def warehouse(spark):
    from salespark.session import scratch_dir
    from salespark.sources.warehouse import Warehouse
    return Warehouse(scratch_dir(spark, "test-warehouse"))


@pytest.fixture()
def folder(spark):
    """A new, empty delivery folder under the session's shared folder."""
    from salespark.session import local_path, scratch_dir
    path = local_path(scratch_dir(spark, "test-deliveries"))
    os.makedirs(path)
    return path


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text.lstrip("\n"))
    return path
