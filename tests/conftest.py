"""Shared fixtures: the Spark session, sample data and generated test tables."""

from __future__ import annotations

import os
import uuid

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from tapledger.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tapledger.session import build_session, session_conf
from tapledger.settings import Settings
from tests.tables import make_edge_case_tables, write_tables

# Force large-table code paths on small inputs: most keys count as skewed and nothing is broadcast.
SMALL_TASK_CONF = {GROUP_ROWS_SETTING: "5", BROADCAST_BYTES_SETTING: "0"}

hypothesis_settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tapledger-tests",
        master="local[*]",
        conf={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The tests run many tiny queries, so planning and code generation dominate the runtime.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_tasks(spark):
    with session_conf(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture
def settings(tmp_path):
    return Settings(
        str(tmp_path / "lake"), database=f"test_{uuid.uuid4().hex}", pause_seconds=0
    )
