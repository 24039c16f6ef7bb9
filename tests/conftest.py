"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = build_session(
        master="local[4]",
        app_name="tidewater-tests",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.driver.memory": "6g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def in_many_ranges(spark):
    """Collect a job's rows with its ordered scans cut into many small ranges."""

    def collect(job, ranges=23):
        usual = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            return job().collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", usual)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    return collect
