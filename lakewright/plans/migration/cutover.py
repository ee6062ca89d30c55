"""Legacy orders cutover: schema changes, historical backfill and blue-green publishing."""

from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp

from lakewright.execution import create_local_dataframe, run_concurrently
from lakewright.functions.casts import parse_as
from lakewright.functions.logic import holds
from lakewright.functions.money import TOTAL_TYPE, total
from lakewright.functions.times import month_label
from lakewright.lake import Lake
from lakewright.operators import quality
from lakewright.operators.keyed import join_per_key, latest_per_key, anti_join
from lakewright.operators.migration import (
    ColumnChanges,
    build_column_change_report,
    write_migrated,
)
from lakewright.operators.publishing import publish
from lakewright.sources.datasets import read_dataset

ORDER_CHANGES = ColumnChanges(
    migrated_from="legacy_orders",
    renamed={"customer_ref": "user_id", "order_time": "ordered_at"},
    retyped={"order_time": "timestamp", "discount_pct": "int"},
    added={"channel": "string"},
    deleted=["clerk_note"],
)

RELEASE_TESTS = {
    "null_keys": lambda df: quality.find_missing_values(df, ["order_id"]),
    "repeated_keys": lambda df: quality.repeated_keys(df, ["order_id"]).dropna(),
    "bad_amounts": lambda df: df.filter(~holds(col("order_amount") > 0)),
}

MONTH = "order_month"
_SOURCE_METRICS_SCHEMA = (
    f"{MONTH} string, source_rows bigint, source_amount {TOTAL_TYPE}"
)


def backfill_orders(
    legacy_df: DataFrame,
    lake: Lake,
    first_month: str = "0001-01",
    last_month: str = "9999-12",
    months_per_batch: int = 24,
) -> None:
    """Backfill a range of months into ``orders`` and log monthly totals to ``backfill_audit``.

    Row counts and amounts are computed for the source before loading and for the target after
    each batch. Months logged as complete are skipped if their source totals are unchanged, so a
    restart only loads pending months. Orders without a parseable timestamp go to
    ``undated_orders``.
    """
    month_col = col(MONTH)
    orders_df = legacy_df.withColumn(
        MONTH, month_label(parse_as(col("order_time"), "timestamp"))
    )
    source_df = orders_df.filter(
        month_col.between(first_month, last_month) | month_col.isNull()
    )
    source_totals, _ = run_concurrently(
        lake.spark,
        _compute_monthly_totals(source_df, "source").collect,
        partial(
            lake.save,
            "undated_orders",
            orders_df.filter(month_col.isNull()).drop(MONTH),
        ),
    )
    target_table = lake.table("orders", partition_by=[MONTH])
    audit_table = lake.table("backfill_audit")
    reconciled_totals = set()
    if audit_table.exists():
        completed_df = get_backfill_status(lake).filter("complete")
        reconciled_totals = set(
            completed_df.select(MONTH, "source_rows", "source_amount").collect()
        )

    pending_totals = sorted(
        set(source_totals) - reconciled_totals, key=lambda row: row[MONTH] or ""
    )
    # If there is nothing to load, run one empty batch so the tables are still created.
    for batch in list(batched(pending_totals, months_per_batch)) or [()]:
        months = [row[MONTH] for row in batch if row[MONTH]]
        target_table.overwrite_partitions(
            orders_df.filter(
                _build_month_pushdown_filter(months) & month_col.isin(months)
            )
        )
        target_totals_df = _compute_monthly_totals(
            target_table.read().filter(month_col.isin(months)), "target"
        )
        audit_table.append(
            _reconcile_monthly_totals(
                create_local_dataframe(lake.spark, batch, _SOURCE_METRICS_SCHEMA),
                target_totals_df,
            )
        )


def get_backfill_status(lake: Lake) -> DataFrame:
    """Return the latest audit log entry for each month."""
    return latest_per_key(lake.read("backfill_audit"), [MONTH], ["measured_at"])


def _compute_monthly_totals(orders_df: DataFrame, prefix: str) -> DataFrame:
    return orders_df.groupBy(MONTH).agg(
        count("*").alias(f"{prefix}_rows"),
        total("order_amount").alias(f"{prefix}_amount"),
    )


def _build_month_pushdown_filter(months: list[str]) -> Column:
    """Build a range predicate on the raw ``order_time`` string so the scan can skip files."""
    return col("order_time").between(
        min(months, default=""), max(months, default="") + "-32"
    )


def _reconcile_monthly_totals(
    source_totals_df: DataFrame, target_totals_df: DataFrame
) -> DataFrame:
    joined_df = join_per_key(
        source_totals_df, target_totals_df, [MONTH], "left"
    ).fillna({"target_rows": 0})
    row_counts_match = col("source_rows") == col("target_rows")
    amounts_match = col("source_amount").eqNullSafe(col("target_amount"))
    return joined_df.withColumns(
        {
            "complete": row_counts_match & amounts_match,
            "measured_at": current_timestamp(),
        }
    )


def orders_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months of the legacy orders and report whether each was fully loaded."""
    lake = Lake.scratch(spark, "orders_backfill")
    backfill_orders(read_dataset(spark, data_dir, "legacy_orders"), lake)
    return get_backfill_status(lake).drop("measured_at")


def migrate_legacy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy orders with their new column names and types."""
    target_table = Lake.scratch(spark, "migrate_columns").table("orders")
    write_migrated(
        read_dataset(spark, data_dir, "legacy_orders"), ORDER_CHANGES, target_table
    )
    return target_table.read()


def migration_metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each migration changed each column, based on catalog metadata."""
    return build_column_change_report(read_dataset(spark, data_dir, "catalog_tables"))


def blue_green_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the valid orders, then all orders; a release must pass its tests to go live."""
    lake = Lake.scratch(spark, "orders_release")
    orders_df = read_dataset(spark, data_dir, "migrated_orders")
    filtered_df = orders_df.filter(
        col("order_id").isNotNull() & (col("order_amount") > 0)
    )
    valid_df = anti_join(
        filtered_df, quality.repeated_keys(orders_df, ["order_id"]), ["order_id"]
    )

    attempts = []
    for release_no, candidate_df in enumerate([valid_df, orders_df], start=1):
        release = publish(lake, "orders", candidate_df, RELEASE_TESTS)
        live_row_count = (
            lake.read("orders").count() if lake.table("orders").exists() else 0
        )
        violation_counts = release.violations.values()
        attempts.append(
            (
                release_no,
                release.row_count,
                *violation_counts,
                release.published,
                live_row_count,
            )
        )
    schema = """release_no int, row_count bigint, null_keys bigint, repeated_keys bigint,
        bad_amounts bigint, published boolean, live_rows bigint"""
    return create_local_dataframe(spark, attempts, schema)
