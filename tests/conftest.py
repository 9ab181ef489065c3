import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfline.session import build_session
from tests.support import awkward
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # Allow two attempts per task so that tests can exercise task retries.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving exposes code that treats UTC timestamps as local time.
        "spark.sql.session.timeZone": "America/New_York",
        # The jobs must not depend on this setting, so the tests keep Spark's default.
        "spark.sql.caseSensitive": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("shelfline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator:
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def tables(sample_dir, tmp_path_factory) -> Tables:
    """Return the sample tables extended with edge-case rows."""
    return Tables.extended(
        sample_dir, awkward.rows(), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def empty_tables(tables, tmp_path_factory) -> Tables:
    return tables.replaced(
        {name: [] for name in tables.names}, tmp_path_factory.mktemp("empty")
    )
