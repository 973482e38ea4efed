import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def pytest_configure(config):
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession
    session = (SparkSession.builder.master("local[4]")
               .appName("ledgerline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        shared = str(tmp_path_factory.mktemp("shared"))
        session.conf.set("spark.checkpoint.dir", shared)
        session.sparkContext.setCheckpointDir(shared)
    yield session
    session.stop()
