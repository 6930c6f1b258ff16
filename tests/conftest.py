"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from seriesflow.session import build_session
from seriesflow.sources.database import Database
from seriesflow.sources.warehouse import Warehouse
from tests.builders import write_feeds

# Every Hypothesis example runs a Spark job, so limit the examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "Europe/Zurich",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated feeds with tens of thousands of rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty feeds."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated feeds and the edge-case feeds."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def land(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Factory that writes the given feeds to a new directory. Omitted feeds are written empty."""
    return lambda **feeds: write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """An empty in-memory database embedded in the Spark process."""
    return Database.configured_or_temporary(spark)
