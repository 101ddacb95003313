"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from postpulse.schemas import TABLE_SCHEMAS
from postpulse.session import session_builder
from postpulse.storage import CHECKPOINT_SETTING
from tests import awkward
from tests.support import LARGE_DATA_CONF, append_parquet_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("postpulse tests")
        # Retry a failed task once, to mimic task retries on a cluster.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Fail on codegen errors instead of silently falling back to interpreted execution.
        .config("spark.sql.codegen.fallback", "false")
        # Hours and dates are defined in UTC; an unusual session offset exposes time zone bugs.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_huge(spark):
    """Run a test with the ``LARGE_DATA_CONF`` settings."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test twice: with the default settings and with the ``as_if_huge`` fixture."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_parquet_file(folder, name, [])
    return str(folder)
