"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import layouts
from tests.support.datasets import DataSet, make_edge_case_dataset
from tests.support.rows import to_arrow_table
from tidegate.cli import discover_queries
from tidegate.schemas import INPUTS
from tidegate.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR instead of a roughened sf0.01",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tidegate-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def documented_layouts():
    """Validate the output schema of each built-in query whenever a test calls it."""
    with pytest.MonkeyPatch.context() as patch:
        for name, query in discover_queries().items():
            patch.setattr(
                f"{query.__module__}.{name}", layouts.with_schema_check(query)
            )
        yield


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return DataSet(data_root / "sf0.001")


@pytest.fixture(scope="session")
def natural(request, data_root):
    """Unmodified tables for model tests, which rely on the original data distribution."""
    return DataSet(data_root / (request.config.getoption("--tables") or "sf0.01"))


@pytest.fixture(scope="session")
def data(request, natural, tmp_path_factory):
    """Tables with hot keys, ties, duplicates and nulls, for tests that check exact results."""
    if request.config.getoption("--tables"):
        return natural
    return make_edge_case_dataset(natural, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a function that writes the given rows as input tables and returns their directory."""

    def write_tables(**tables):
        input_dir = tmp_path_factory.mktemp("inputs")
        for name, schema in INPUTS.items():
            pq.write_table(
                to_arrow_table(schema, tables.get(name, [])),
                input_dir / f"{name}.parquet",
            )
        return str(input_dir)

    return write_tables
