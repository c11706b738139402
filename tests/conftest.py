"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory, at a scale factor large enough to train trees."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    """Return a directory of tables that combine a few sample rows with many edge cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    """Return a directory where all tables are empty except the saved models and training records."""
    output_dir = tmp_path_factory.mktemp("empty")
    awkward_data.write_empty_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one Spark config value."""

    @contextmanager
    def override_conf(key, value):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def many_tasks(setting):
    """Disable AQE partition coalescing so that groups span tasks, as on a cluster."""
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
