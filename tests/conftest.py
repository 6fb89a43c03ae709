"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import fleet
from tests.support import write_tables
from tripledger.operators import trips
from tripledger.session import build_session
from tripledger.sources import job_log


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Limit UI overhead: the tests run thousands of queries whose plans are never viewed.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a time zone with DST so that any unintended timestamp conversion fails a test.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with a few thousand realistic trips."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample dataset with enough realistic trips for hourly counts to show a pattern."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case dataset with many ties, gaps and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **fleet.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def as_if_many_batches(monkeypatch):
    """Compact the job log into a snapshot every two batches, and bucket it regardless of size."""
    monkeypatch.setattr(job_log, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(job_log, "_BYTES_PER_BUCKET", 1)


@pytest.fixture
def as_if_long_history(monkeypatch):
    """Force stored tables to be filtered to the batch's jobs, even though they are too small to benefit."""
    monkeypatch.setattr(trips, "outweighs_broadcast", lambda df: True)
