"""Shared fixtures for the Spark session and match log datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from earlygame.session import build_session, settings_applied
from tests.made_up_logs import make_edge_case_tables, write_logs


def dataset_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("earlygame tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_logs() -> str:
    """Logs for about 500 matches with typical data quality issues."""
    return dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_logs() -> str:
    """Logs for about 50 matches, far fewer than the number of features."""
    return dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_logs(tmp_path_factory) -> str:
    """Synthetic logs in which nearly every match is an edge case."""
    return write_logs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory) -> str:
    """Logs in which every table is empty."""
    return write_logs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def logs_of(tmp_path_factory):
    """Return a factory that writes each table's rows, given as dicts, to a new log directory."""
    return lambda **tables: write_logs(tmp_path_factory.mktemp("logs"), **tables)


@pytest.fixture
def spark_settings(spark):
    """Return a function that overrides the shared session's settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_applied(spark, settings))
