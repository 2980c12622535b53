"""Shared fixtures: the Spark session and the input tables for end-to-end query tests."""

import os
from pathlib import Path

import duckdb
import pytest

from tests import odd_tables
from timbrel.session import build_session
from timbrel.sources.schemas import SCHEMAS


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run all whole queries on this folder of TEST_DATA_DIR, or on 'built'",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def built_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write_all_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def data_dir(request) -> str:
    """Return the input table directory.

    Defaults to the tables from :mod:`tests.odd_tables`, unless ``--tables`` or the test module's
    ``TABLES`` selects a sample dataset.
    """
    dataset = request.config.getoption("--tables") or getattr(
        request.module, "TABLES", "built"
    )
    if dataset == "built":
        return request.getfixturevalue("built_tables")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], dataset))


@pytest.fixture(scope="module")
def sql(data_dir):
    """Return a function that runs DuckDB SQL on the input tables and returns rows as dicts."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).to_arrow_table().to_pylist()


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test; restore it on teardown."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Keep small inputs spread across many partitions to simulate large inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
