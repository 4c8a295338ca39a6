"""Shared fixtures for the local Spark session and the sample tables."""

import os
from pathlib import Path

import duckdb
import pytest

from hirescope.schemas import TABLES
from hirescope.session import build_session

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark options for the duration of one test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing so small inputs run like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir(request):
    sample = request.config.getoption("--sample", "sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], sample))


@pytest.fixture(scope="session")
def duck(sample_dir):
    """Return a function that queries the sample tables in DuckDB and returns rows as dicts."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")

    def run_query(sql):
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query
