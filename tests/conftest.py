"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from reelsmith.runtime import build_session, session_settings
from tests.awkward import make_edge_case_tables
from tests.helpers import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample tables that are large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return make_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark session setting for the current test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            session_settings(spark, {key: value})
        )
