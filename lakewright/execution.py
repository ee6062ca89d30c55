"""Helpers that control how Spark executes a plan without changing its results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.session import get_shared_scratch_dir

MAX_CONCURRENT_ACTIONS = 8

# Exceptions that Spark raises when a table cannot be resolved or read.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Typical Parquet row group size. Files are split at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024**2


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory so the result survives executor loss."""
    get_shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def drop_size_estimate(rows: DataFrame) -> DataFrame:
    """Return the same rows without the optimizer's size statistics.

    A join's size estimate is the product of its inputs' estimates and survives ``materialize``.
    In a loop that joins a DataFrame with its own aggregate, the number of digits in the estimate
    would double on every iteration.
    """
    spark = rows.sparkSession
    jdf = spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema())
    return DataFrame(jdf, spark)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across all cores.

    Input with enough files or bytes to saturate the cluster is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(rows) >= cores * ROW_GROUP_BYTES
        or len(rows.inputFiles()) >= cores
    ):
        return rows
    return rows.repartition(cores)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def first_line(exc: Exception) -> str:
    """Return the first line of an error message, omitting Spark's query plan and stack trace."""
    return str(getattr(exc, "java_exception", exc)).strip().partition("\n")[0]
