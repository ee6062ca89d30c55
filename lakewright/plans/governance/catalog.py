"""Governed table definitions, catalog lookups and writable copies for policy enforcement."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from lakewright.execution import create_local_dataframe, run_concurrently
from lakewright.lake import Lake
from lakewright.operators.keyed import first_per_key
from lakewright.sources.datasets import read_dataset
from lakewright.sources.tables import Table

_NAME_PARTS = ["catalog_name", "schema_name", "table_name"]


class GovernedTable(NamedTuple):
    """A table's catalog identifier and the date column used for partitioning and retention."""

    catalog_name: str
    schema_name: str
    table_name: str
    date_column: str

    @property
    def full_name(self) -> str:
        """The fully qualified name, ``catalog.schema.table``."""
        return f"{self.catalog_name}.{self.schema_name}.{self.table_name}"


EVENTS = GovernedTable("main", "stage", "raw_user_events", "created_at")
USERS = GovernedTable("main", "stage", "raw_users", "updated_at")
LOADS = GovernedTable("main", "stage", "daily_loads", "event_date")
LEGACY_ORDERS = GovernedTable("main", "stage", "legacy_orders", "order_time")
ORDERS = GovernedTable("main", "core", "migrated_orders", "ordered_at")


def get_catalog_entries(
    catalog: DataFrame, tables: Sequence[GovernedTable]
) -> DataFrame:
    """Return exactly one catalog row per table, with null metadata for unregistered tables."""
    schema = ", ".join(f"{part} string" for part in _NAME_PARTS)
    table_names = create_local_dataframe(
        catalog.sparkSession, [table[:3] for table in tables], schema
    )
    candidates = catalog.filter(
        col("table_name").isin([table.table_name for table in tables])
    )
    return first_per_key(
        table_names.join(candidates, _NAME_PARTS, "left"), _NAME_PARTS, ["table_id"]
    )


def copy_datasets_to_lake(
    lake: Lake, data_dir: str, tables: Sequence[GovernedTable]
) -> Mapping[GovernedTable, Table]:
    """Copy read-only datasets to lake tables that support deletes, partitioned by quarter."""

    def copy_dataset(table: GovernedTable) -> Table:
        quarter = trunc(col(table.date_column).try_cast("date"), "quarter")
        df = read_dataset(lake.spark, data_dir, table.table_name)
        target = lake.table(table.table_name, partition_by=["quarter"])
        target.overwrite(df.withColumn("quarter", quarter))
        return target

    return dict(
        zip(
            tables,
            run_concurrently(
                lake.spark, *(partial(copy_dataset, table) for table in tables)
            ),
        )
    )
