"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from learnflow.session import build_session
from tests import odd_rows

# Each Hypothesis example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # This zone has a DST transition in the logs' date range, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Data directory containing only the edge-case rows."""
    return odd_rows.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, samples) -> str:
    """Data directory combining the smallest sample dataset with the edge-case rows."""
    return odd_rows.write_tables(tmp_path_factory.mktemp("mixed"), samples / "sf0.001")
