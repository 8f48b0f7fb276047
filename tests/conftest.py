"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from celldrift.operators import joins
from celldrift.session import build_session
from tests import odd_fleet
from tests.rows import write_tables

# On inputs this small, JIT optimization and subprocess startup cost more than the jobs themselves.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic dataset of about 60 vehicles."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a dataset large enough to evaluate the accuracy of trained models."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return odd_fleet.build_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, odd_tables) -> str:
    """Path to a small edge-case dataset with nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and VIN list filters so every join takes the large-table path."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "LISTED_VINS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
