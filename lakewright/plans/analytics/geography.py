"""Enrich customers with nation and region names from small lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakewright.operators.lookups import join_lookup
from lakewright.sources.datasets import SCHEMAS
from lakewright.sources.files import read_files


def add_geography(
    customers: DataFrame, nation_seed_path: str, region_table_path: str
) -> DataFrame:
    """Add ``nation_name`` from a CSV seed and ``region_name`` from an external Parquet table.

    Both are re-read on every call, so changes to either take effect immediately.
    """
    spark = customers.sparkSession
    nations = read_files(spark, nation_seed_path, SCHEMAS["nation"], "csv").select(
        col("n_nationkey").alias("c_nationkey"),
        col("n_name").alias("nation_name"),
        col("n_regionkey").alias("r_regionkey"),
    )
    regions = read_files(spark, region_table_path, SCHEMAS["region"])
    geography = join_lookup(
        nations, regions.withColumnRenamed("r_name", "region_name"), ["r_regionkey"]
    )
    return join_lookup(customers, geography.drop("r_regionkey"), ["c_nationkey"])
