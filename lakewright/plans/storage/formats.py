"""Exports to columnar and compressed text formats, each verified by reading it back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length

from lakewright.execution import run_concurrently
from lakewright.functions.money import total
from lakewright.lake import Lake
from lakewright.operators.keyed import union_all
from lakewright.sources.datasets import read_dataset
from lakewright.sources.files import read_files, write_archive, write_files

# Maps each export name to its (file format, compression codec).
COLUMNAR_FORMATS = {
    "parquet_snappy": ("parquet", "snappy"),
    "parquet_zstd": ("parquet", "zstd"),
    "orc": ("orc", "snappy"),
}


def columnar_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events in each columnar format and return control totals for each export."""
    lake = Lake.scratch(spark, "columnar_export")
    events = read_dataset(spark, data_dir, "raw_user_events")

    def export_and_read_back(export_name: str) -> DataFrame:
        file_format, codec = COLUMNAR_FORMATS[export_name]
        write_files(events, lake.folder(export_name), file_format, compression=codec)
        exported = read_files(
            spark, lake.folder(export_name), events.schema, file_format
        )
        return exported.withColumn("file_format", lit(export_name))

    exports = run_concurrently(
        spark, *(partial(export_and_read_back, name) for name in COLUMNAR_FORMATS)
    )
    return (
        union_all(exports)
        .groupBy("file_format", "event_type")
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("total_amount"),
            F.sum(octet_length("properties")).alias("properties_bytes"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def gzip_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the legacy orders as GZIP CSV and JSON Lines, and restore them from both.

    CSV does not distinguish empty strings from nulls, so both are restored as null.
    """
    lake = Lake.scratch(spark, "text_archive")
    orders = read_dataset(spark, data_dir, "legacy_orders")

    def round_trip(file_format: str) -> DataFrame:
        write_archive(orders, lake.folder(file_format), file_format)
        restored = read_files(
            spark, lake.folder(file_format), orders.schema, file_format
        )
        return restored.withColumn("archive_format", lit(file_format))

    restored = union_all(
        run_concurrently(spark, partial(round_trip, "csv"), partial(round_trip, "json"))
    )
    return restored.select(
        "archive_format",
        "order_id",
        "status",
        "order_amount",
        "order_time",
        "clerk_note",
    )
