"""Shared pytest fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabshare.settings import overridden
from tests.made_up import write_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Sample dataset with one year of trips (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def busy_city_dir() -> str:
    """Sample dataset for the same year with ten times as many trips (scale factor 0.1)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case dataset: a few hundred trips in a few busy hours, with ties and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(overridden(spark, overrides))


@pytest.fixture
def tiny_limits(settings) -> None:
    """Lower the size thresholds so that small tables exercise the hot-key code paths."""
    settings(
        {
            "spark.cabshare.tileRows": 12,
            "spark.cabshare.quietTrips": 25,
            "spark.cabshare.taskRows": 30,
            "spark.cabshare.broadcastRows": 3,
        }
    )


@pytest.fixture(params=["city", "odd", "odd-split"])
def data_dir(request) -> str:
    """Parametrize over datasets; 'odd-split' is the edge-case dataset with ``tiny_limits``."""
    name, _, split = request.param.partition("-")
    if split:
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{name}_dir")
