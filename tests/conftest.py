"""Shared fixtures: the Spark session and the datasets used to test queries.

The tests generate ``awkward`` and ``empty``. Any other name is a directory in ``TEST_DATA_DIR``.
"""

import os
from pathlib import Path

import pytest

from shelfwatch.operators.segments import MAX_ROWS_CONF
from shelfwatch.session import build_session
from shelfwatch.sources.folders import Location
from tests.support import awkward_tables
from tests.support.deployment import SAMPLE_TRANSACTIONS, Deployment, to_log_records
from tests.support.frames import DataSet, settings
from tests.support.scenarios import history

TASK_ATTEMPTS = 2

# Settings for the edge-case tables: hot items are split into many segments, Arrow batch boundaries
# fall within an item's rows, and the time zone has a DST transition within the data's time range.
STRESS_SETTINGS = {
    MAX_ROWS_CONF: "150",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def pytest_addoption(parser):
    parser.addoption(
        "--data", help="check the queries on these data sets, e.g. sf0.01,empty"
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "data(*names): the data sets that a test uses by default"
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        data_option = metafunc.config.getoption("--data", None)
        marker = metafunc.definition.get_closest_marker("data")
        names = (
            data_option.split(",")
            if data_option
            else marker.args if marker else ["awkward"]
        )
        metafunc.parametrize("data", names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.driver.memory": "6g",
        # The tests run many short jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", f"local[*,{TASK_ATTEMPTS}]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    awkward_tables.write(root / "awkward")
    awkward_tables.write(root / "empty", empty=True)
    return root


@pytest.fixture
def data(request, spark, built_tables):
    name = request.param
    root = (
        built_tables
        if name in ("awkward", "empty")
        else Path(os.environ["TEST_DATA_DIR"])
    )
    with settings(spark, STRESS_SETTINGS if name == "awkward" else {}):
        yield DataSet(str(root / name))


@pytest.fixture
def small_segments(spark):
    """Split groups with more than seven rows into segments."""
    with settings(spark, {MAX_ROWS_CONF: "7"}):
        yield


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


@pytest.fixture
def traffic(spark):
    return history(spark, SAMPLE_TRANSACTIONS)


@pytest.fixture
def log(traffic):
    return to_log_records(traffic)


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads an output table written by a query under ``tmp_path``."""
    return lambda name: spark.read.parquet(f"{tmp_path}/output/{name}").drop("batch")


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the next write to a path suffix fail after staging."""
    failing_suffixes = set()
    original_create_once = Location.create_once

    def failing_create_once(location, write):
        def write_then_fail(staging):
            write(staging)
            for suffix in filter(location.path.endswith, list(failing_suffixes)):
                failing_suffixes.remove(suffix)
                raise OSError("staged failure")

        return original_create_once(location, write_then_fail)

    monkeypatch.setattr(Location, "create_once", failing_create_once)
    return failing_suffixes.add
