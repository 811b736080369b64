import os

import pytest

from tests.awkward import write_edge_case_copy
from tests.support import Tables
from tripclock import build_session
from tripclock.operators.joins import BROADCAST_LIMIT_KEY
from tripclock.sources.tables import Workspace

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return write_edge_case_copy(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tables(tmp_path):
    return Tables(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    thresholds = {
        BROADCAST_LIMIT_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in thresholds.items():
        spark.conf.set(key, value)
    yield
    for key in thresholds:
        spark.conf.unset(key)
