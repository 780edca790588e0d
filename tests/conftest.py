"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablevet.operators.frames import create_small_df
from tests.awkward import generate_edge_case_rows, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a time zone with daylight saving time to expose code that assumes UTC.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample warehouse at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session config, restoring the original values on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def awkward_folder(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    return write_warehouse(output_dir, data_root / "sf0.001", generate_edge_case_rows())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def warehouse(request, data_root, awkward_folder):
    """Return a warehouse path, parametrised over the realistic sample and synthetic edge cases."""
    return str(data_root / "sf0.01" if request.param == "sample" else awkward_folder)


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)
