"""Shared SparkSession and raw zone fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from tests.odd_zone import dataset_names, write_edge_case_zone
from tests.sessions import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to catch results that depend on the time zone."""
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    """Simulate large-scale plans on small data: disable auto-broadcast and coalescing, and lower skew join thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def small_zone() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_zone() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_edge_case_zone(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        write_edge_case_zone(tmp_path_factory.mktemp("empty"), emptied=dataset_names())
    )
