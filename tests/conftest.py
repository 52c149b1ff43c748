import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[8]")
         .appName("carelake-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-test-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def tables():
    """Folder of a named dataset under TEST_DATA_DIR ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""

    def folder(name: str) -> str:
        path = os.path.join(data_root(), name)
        if not os.path.isdir(path):
            pytest.skip(f"dataset {name} is not under TEST_DATA_DIR")
        return path

    return folder


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    import uuid

    return f"{spark.sparkContext.getCheckpointDir()}/t-{uuid.uuid4().hex[:10]}"
