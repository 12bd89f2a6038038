"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward


@pytest.fixture(scope="session")
def spark():
    """Local Spark session. Its time zone has a half-hour offset and DST to catch time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory containing small edge-case tables."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture
def session_option(spark):
    """Function that sets a Spark config option for the duration of one test."""
    keys = []

    def set_option(key: str, value: str) -> None:
        keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in keys:
        spark.conf.unset(key)
