"""Fixtures for all test directories, defined once so that they share one Spark session."""

import os
import uuid
from pathlib import Path

import pytest

from logkiln.session import session_builder
from logkiln.settings import Settings
from logkiln.sources.warehouse import Warehouse
from tests import snapshots

# The DST gap on 2026-03-08 from 02:00 to 03:00 exposes any dependence on the time zone.
NON_UTC_TIMEZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Use four cores and retry a failed task once, to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.session.timeZone": NON_UTC_TIMEZONE,
    }
    session = session_builder(local_cores=4).config(map=spark_conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    java = session._jvm.java
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone(NON_UTC_TIMEZONE))
    java.lang.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return snapshots.write(
        tmp_path_factory.mktemp("odd"), snapshots.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return snapshots.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the standard, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def log_dir(tmp_path):
    directory = tmp_path / "log files"
    directory.mkdir()
    return directory


@pytest.fixture
def open_warehouse(spark, tmp_path, log_dir):
    """Return a factory that opens the test's isolated warehouse with optional setting overrides."""
    defaults = {
        "database": f"test_{uuid.uuid4().hex}",
        "log_dir": str(log_dir),
        "warehouse_dir": str(tmp_path / "ware house"),
        "archive_root": str(tmp_path / "archive"),
    }
    return lambda **overrides: Warehouse(spark, Settings(**defaults | overrides))


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()
