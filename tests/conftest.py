"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sparksift.session import start_session
from tests.support import LARGE_TABLE_SETTINGS, FakeShop, settings

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Fail on missing join keys instead of silently producing a Cartesian product.
    "spark.sql.crossJoin.enabled": "false",
    "spark.driver.memory": "6g",
    # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole jobs run on",
    )


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = start_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture
def shop(spark, tmp_path) -> FakeShop:
    return FakeShop(tmp_path / "tables")


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "destination")


@pytest.fixture
def like_large_tables(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield
