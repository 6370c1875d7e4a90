"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from journeykit.runtime import get_session, session_settings
from journeykit.sources.tables import Workspace
from tests import shop
from tests.workers import run_in_workers


def pytest_addoption(parser):
    default = min(4, (os.cpu_count() or 1) // 2)
    parser.addoption(
        "--workers",
        type=int,
        default=default,
        help="processes that share the test files",
    )


def pytest_runtestloop(session):
    options = session.config.option
    n_workers = min(
        getattr(options, "workers", 1), len({item.path for item in session.items})
    )
    if n_workers < 2 or options.collectonly or options.usepdb or session.testsfailed:
        return None
    run_in_workers(session, n_workers)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a separate directory per process, because some tests count scratch tables.
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Small inline DataFrames would otherwise produce one task and one file per core.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone. This one has a DST transition within the logs' date range.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_tasks(spark):
    with session_settings(spark, shop.TINY_TASK_SETTINGS):
        yield


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return shop.write_shop(
        tmp_path_factory.mktemp("odd_shop"), **shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shop.write_shop(tmp_path_factory.mktemp("empty_shop"))
