"""Fixtures for a shared Spark session, sample data directories and an empty lake per test."""

import os

import pyarrow.parquet as pq
import pytest

from lakewright import Lake, build_session
from lakewright.execution import create_local_dataframe
from lakewright.sources.datasets import SCHEMAS, dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Test inputs are too small to benefit from the optimizing JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={temp_dir}",
    }
    # Retry each failed task once to mimic cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    yield session
    session.stop()


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark, "test")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and tuples."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def dataset(spark):
    """Build a DataFrame for a named dataset from dicts. Missing columns default to null."""

    def build_dataset(name, *rows):
        columns = create_local_dataframe(spark, [], SCHEMAS[name]).columns
        return create_local_dataframe(
            spark, [tuple(map(row.get, columns)) for row in rows], SCHEMAS[name]
        )

    return build_dataset


@pytest.fixture
def own_data(dataset, tmp_path):
    """Write datasets, given as lists of dicts, to a temporary directory and return its path."""

    def write_datasets(**datasets):
        for name, rows in datasets.items():
            pq.write_table(
                dataset(name, *rows).toArrow(), dataset_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_datasets


@pytest.fixture
def settings(spark):
    """Override Spark session configs for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
