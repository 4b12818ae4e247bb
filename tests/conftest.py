"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from paysentry.session import build_session
from tests.awkward_export import write_edge_case_export
from tests.support import spreading_out

# Generated code in these tests is too short-lived to benefit from the optimising JIT compiler.
# Hadoop spawns a process for every local file it writes, so process launch must also be fast.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to catch zone-dependent results."""
    session = build_session(
        "paysentry-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the exported tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Tables in which even rare categories have both labels, so converged weights are finite."""
    return str(data_root / "sf0.1")


@pytest.fixture
def spread_out(spark):
    with spreading_out(spark):
        yield


@pytest.fixture
def writes(monkeypatch):
    """Record the path and DataFrame of every Parquet write, in call order."""
    calls = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        calls.append((path, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_export(folder)
    return str(folder)
