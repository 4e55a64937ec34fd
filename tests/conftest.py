"""A local Spark session shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.support import data_root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return str(data_root() / "odd")
