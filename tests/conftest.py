import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from namepulse.operators import cooccurrence, skew
from namepulse.sources.workspace import Workspace
from namepulse.streaming.runner import ROCKSDB_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone to verify that results are time zone independent."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture(params=["plain", "salted"])
def any_skew(request, monkeypatch):
    """Run a test twice: with default hot-key thresholds, then with ones low enough to force salting."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "HOT_ROWS", 3)
        monkeypatch.setattr(cooccurrence, "TILE_NAMES", 3)


@pytest.fixture
def many_tasks(spark):
    """Force even tiny shuffles to use multiple partitions, as they would with real data."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def rocksdb(spark):
    """Use the RocksDB state store, as the jobs do on a cluster."""
    for key, value in ROCKSDB_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in ROCKSDB_SETTINGS:
        spark.conf.unset(key)
