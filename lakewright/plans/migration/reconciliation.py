"""Reconcile the migrated orders against the legacy orders and report discrepancies."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from lakewright.lake import Lake
from lakewright.operators import reconcile
from lakewright.operators.reconcile import KeyedComparison, TablePair
from lakewright.sources.datasets import read_dataset

ORDER_KEY = ("order_id",)
COMPARED_COLUMNS = ("status", "order_amount", "item_count", "discount_pct")


class Reconciliation(NamedTuple):
    """Result of comparing two tables: row-level discrepancies and six summary counts."""

    discrepancies: DataFrame
    summary: DataFrame


def reconcile_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compared_columns: Sequence[str],
) -> Reconciliation:
    """Join two tables on ``keys`` and compare them row by row."""
    comparison = KeyedComparison(old_df, new_df, keys, compared_columns)
    return Reconciliation(comparison.discrepancies(), comparison.summary())


def log_aggregate_checks(pairs: Mapping[str, TablePair], lake: Lake) -> None:
    """Compare aggregates for each table pair and append the results to ``reconciliation_log``."""
    results_df = reconcile.compare_aggregates(pairs).withColumn(
        "checked_at", current_timestamp()
    )
    lake.table("reconciliation_log").append(results_df)


def _orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    legacy_df = read_dataset(spark, data_dir, "legacy_orders")
    return legacy_df, read_dataset(spark, data_dir, "migrated_orders")


def migration_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order that the migration lost, added or changed."""
    return reconcile_by_key(
        *_orders(spark, data_dir), ORDER_KEY, COMPARED_COLUMNS
    ).discrepancies


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unmatched orders per table, key matches, and matches whose values differ."""
    return KeyedComparison(
        *_orders(spark, data_dir), ORDER_KEY, COMPARED_COLUMNS
    ).summary()


def reconcile_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column among orders matched by key, to help prioritize fixes."""
    comparison = KeyedComparison(*_orders(spark, data_dir), ORDER_KEY, COMPARED_COLUMNS)
    return comparison.mismatches_by_column()


def reconcile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the same 10% sample of order IDs in both tables."""
    old_df, new_df = (
        reconcile.sample_keys(df, ORDER_KEY, 0.1) for df in _orders(spark, data_dir)
    )
    comparison_df = KeyedComparison(old_df, new_df, ORDER_KEY, COMPARED_COLUMNS).rows()
    return comparison_df.select(*ORDER_KEY, "existence_status", "any_data_mismatch")


def reconcile_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log whether row counts and numeric aggregates match before and after the migration."""
    lake = Lake.scratch(spark, "reconcile_totals")
    pair = TablePair(
        *_orders(spark, data_dir), ["order_amount", "item_count", "discount_pct"]
    )
    log_aggregate_checks({"orders": pair}, lake)
    log_df = lake.read("reconciliation_log")
    return log_df.select("column_name", "metric", "old_value", "new_value", "matches")


def reconcile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare value counts for status, region and category to detect corrupted values."""
    return reconcile.compare_domains(
        *_orders(spark, data_dir), ["status", "region", "category"]
    )


def reconcile_full_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rows that occur more often in one table than the other, without using a key."""
    legacy_df, migrated_df = _orders(spark, data_dir)
    columns = [
        "order_id",
        "user_id",
        "region",
        "category",
        "product_id",
        "status",
        "order_amount",
        "item_count",
    ]
    renamed_df = legacy_df.withColumnRenamed("customer_ref", "user_id")
    return reconcile.compare_rows(renamed_df, migrated_df, columns)
