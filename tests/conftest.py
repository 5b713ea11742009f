"""Shared fixtures for the Spark session and the sample data directory."""

import os
from pathlib import Path

import pytest

from shoalbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use all cores and retry a failed task once.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the JVM's optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample stores.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])
