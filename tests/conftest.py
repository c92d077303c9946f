"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import catalogs
from tremora.sources.store import TableStore

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tremora tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write edge-case data: malformed values, duplicates, ties, and polar and antimeridian events."""
    return catalogs.write_tables(
        tmp_path_factory.mktemp("awkward"),
        quake_history=catalogs.make_edge_case_history(),
        quake_feed=catalogs.make_edge_case_feed(),
        download_lines=catalogs.make_edge_case_downloads(),
        seismic_zones=catalogs.make_edge_case_zones(),
        map_views=catalogs.make_edge_case_views(),
    )


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory) -> str:
    """Write events that follow :func:`catalogs.true_magnitude`, plus dirty and duplicate rows."""
    return catalogs.write_tables(
        tmp_path_factory.mktemp("learnable"),
        quake_history=catalogs.make_learnable_history(),
        quake_feed=catalogs.make_learnable_feed(),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return catalogs.write_tables(tmp_path_factory.mktemp("empty"))
