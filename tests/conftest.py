"""Shared fixtures, including a local Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from table_parity import limits
from table_parity.runtime import build_session
from table_parity.sources.store import ProfileStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session. Its time zone is deliberately far from UTC, since no result may depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> ProfileStore:
    return ProfileStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the size thresholds so that small tables use the query plans meant for very large ones."""
    monkeypatch.setattr(limits, "WINDOW_ROWS", 3)
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 20)
    monkeypatch.setattr(limits, "SALTS", 4)
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(limits, "SCREEN_WORDS", 64)
    monkeypatch.setattr(limits, "TRIAL_ROWS", 3)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)
