import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="banklens-test-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("banklens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="banklens-work-", dir="/tmp")
