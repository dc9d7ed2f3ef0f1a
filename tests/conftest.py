import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventide import session as sess


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eventide-test-checkpoints-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("eventide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    sess.configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="eventide-test-")
