"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.session import build_session
from tests.support.awkward import awkward_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Use a time zone with a DST transition within the data to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_tables(), [])
    )


@pytest.fixture
def data(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a check concurrently for all selected parametrised cases and wait for the current one.

    Small jobs are dominated by query planning, so running several at once uses the cores better.
    """
    futures = {}

    def await_case(test_request, check):
        for item in request.session.items:
            if item.function is test_request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[test_request.node.nodeid].result()

    pool = ThreadPoolExecutor(6)
    yield await_case
    pool.shutdown(cancel_futures=True)
