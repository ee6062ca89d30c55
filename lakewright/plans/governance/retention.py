"""Retention jobs: tag each table with its retention period and delete expired rows."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from lakewright.execution import create_local_dataframe, run_concurrently
from lakewright.functions.times import month_label
from lakewright.lake import Lake
from lakewright.operators import retention
from lakewright.operators.incremental import delete_where, merge
from lakewright.operators.inventory import full_name
from lakewright.plans.governance import catalog as governed
from lakewright.plans.governance.catalog import GovernedTable
from lakewright.sources.datasets import read_dataset
from lakewright.sources.tables import Table

log = logging.getLogger(__name__)


def upsert_retention_tags(catalog: DataFrame, lake: Lake) -> None:
    """Upsert each table's current retention tag into ``retention_policy``."""
    tagged_catalog = retention.add_retention_tag(catalog)
    tags = tagged_catalog.select(
        "table_id", full_name(), "retention_tag", "is_override"
    )
    merge(lake.table("retention_policy"), tags, ["table_id"])


def enforce_retention(
    catalog: DataFrame,
    tables: Mapping[GovernedTable, Table],
    run_date: date,
    today: date | None = None,
) -> DataFrame:
    """Delete expired rows according to each table's retention tag and return a report.

    An invalid tag is logged and reported as ``unreadable``. No rows are deleted if the tag is
    invalid or the run date is in the future.
    """
    spark = catalog.sparkSession
    entries = retention.add_retention_tag(
        governed.get_catalog_entries(catalog, list(tables))
    )
    tags = dict(entries.select(full_name(), "retention_tag").collect())

    def delete_expired_rows(table: GovernedTable, target: Table) -> tuple:
        tag = tags[table.full_name]
        cutoff = retention.get_cutoff_date(tag, run_date)
        is_invalid_tag = cutoff is None and tag != retention.PERMANENT
        if is_invalid_tag:
            log.warning("%s has the unreadable retention tag %r.", table.full_name, tag)
        is_expired = to_date(table.date_column) < lit(cutoff)
        result = delete_where(
            target, is_expired & lit(retention.is_due(run_date, today))
        )
        return (
            table.table_name,
            tag,
            cutoff,
            result.kept,
            result.removed,
            is_invalid_tag,
        )

    report_rows = run_concurrently(
        spark, *(partial(delete_expired_rows, *item) for item in tables.items())
    )
    schema = """table_name string, retention_tag string, cutoff_date date, kept_rows bigint,
        expired_rows bigint, unreadable boolean"""
    return create_local_dataframe(spark, report_rows, schema)


def retention_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the retention tag of every table and view."""
    lake = Lake.scratch(spark, "retention_tags")
    upsert_retention_tags(read_dataset(spark, data_dir, "catalog_tables"), lake)
    return lake.read("retention_policy")


def retention_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce retention on the events, users, loads and orders tables as of 30 April 2025."""
    lake = Lake.scratch(spark, "retention_enforce")
    tables = [governed.EVENTS, governed.USERS, governed.LOADS, governed.ORDERS]
    targets = governed.copy_datasets_to_lake(lake, data_dir, tables)
    catalog = read_dataset(spark, data_dir, "catalog_tables")
    report = enforce_retention(
        catalog, targets, date(2025, 4, 30), today=date(2025, 5, 1)
    )
    return report.drop("unreadable")


def retention_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-year retention as of 30 April 2025 and return the remaining orders.

    A second run with a future run date is expected to be a no-op.
    """
    orders = read_dataset(spark, data_dir, "migrated_orders").withColumns(
        {"order_date": to_date("ordered_at"), "order_month": month_label("ordered_at")}
    )
    table = Lake.scratch(spark, "retention_delete").table(
        "orders", partition_by=["order_month"]
    )
    table.overwrite(orders)
    for run_date in (date(2025, 4, 30), date(2026, 1, 1)):
        retention.expire_rows(
            table, run_date, date_column="order_date", today=date(2025, 5, 1)
        )
    return table.read().select("order_id", "user_id", "order_amount", "order_date")
