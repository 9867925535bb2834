"""Shared fixtures for the Spark session, input snapshots and a temporary lakehouse."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platewise.session import build_session
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.snapshot import Snapshot
from tests.awkward_snapshot import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session that retries a failed task once, to mimic task retries on a cluster."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    """Path to a snapshot of 1,000 pitches."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    """Path to a snapshot of 10,000 pitches, enough for a model to learn the strike zone."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    """A snapshot of edge cases."""
    return Snapshot(
        spark,
        write_snapshot(
            spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
    )


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    """An empty temporary lakehouse."""
    return Lakehouse.scratch(spark)
