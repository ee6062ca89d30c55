"""Storage audits of the bucket listing taken on 1 May 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.times import start_of_day
from lakewright.lake import Lake
from lakewright.operators import inventory
from lakewright.operators.inventory import LifecycleRule
from lakewright.sources.datasets import read_dataset

LISTING_DATE = date(2025, 5, 1)

LIFECYCLE_RULES = (
    LifecycleRule("expire-raw", "raw/", expire_after_days=90),
    LifecycleRule("archive-processed", "processed/", archive_after_days=180),
)


def audit_storage(
    catalog: DataFrame, files: DataFrame, lake: Lake, count: int = 100
) -> DataFrame:
    """Return the largest tables and record unreadable ones in ``unreadable_tables``."""
    unreadable = inventory.select_auditable_tables(catalog).filter("not readable")
    lake.save("unreadable_tables", unreadable.select("table_id", inventory.full_name()))
    return inventory.largest_tables(inventory.table_inventory(catalog, files), count)


def _read_catalog_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = read_dataset(spark, data_dir, "catalog_tables")
    return catalog, read_dataset(spark, data_dir, "lake_files")


def audit_largest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest tables by storage size."""
    return audit_storage(
        *_read_catalog_and_files(spark, data_dir), Lake.scratch(spark, "storage_audit")
    )


def table_storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's format, live size and file count, modification time and unused bytes."""
    return inventory.table_inventory(*_read_catalog_and_files(spark, data_dir)).select(
        "table_id",
        inventory.full_name(),
        "table_format",
        "readable",
        "size_bytes",
        "num_files",
        "last_modified",
        "dead_bytes",
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders that are candidates for small-file compaction."""
    return inventory.find_small_file_folders(
        read_dataset(spark, data_dir, "lake_files")
    )


def file_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the action that the bucket's lifecycle rules would apply to each file."""
    files = read_dataset(spark, data_dir, "lake_files")
    actions = inventory.lifecycle_actions(files, LIFECYCLE_RULES, LISTING_DATE)
    return actions.select("file_path", "size_bytes", "age_days", "rule_id", "action")


def vacuum_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that their table has not referenced for more than seven days."""
    catalog, files = _read_catalog_and_files(spark, data_dir)
    return inventory.find_vacuum_candidates(files, catalog, start_of_day(LISTING_DATE))


def table_restore_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table version and whether it is restorable after a vacuum with 7-day retention."""
    catalog, files = _read_catalog_and_files(spark, data_dir)
    return inventory.restore_points(files, catalog, start_of_day(LISTING_DATE))
