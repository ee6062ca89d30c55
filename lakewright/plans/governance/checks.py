"""Data quality checks on the raw tables. Each returns its violations; an empty result passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from lakewright.operators import quality
from lakewright.operators.keyed import union_all
from lakewright.sources.datasets import read_dataset

EVENT_TYPES = (
    "page_view",
    "search",
    "add_to_cart",
    "checkout",
    "purchase",
    "signup",
    "refund",
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null user ID or event date."""
    events = read_dataset(spark, data_dir, "raw_user_events")
    events_with_date = events.withColumn("event_date", to_date("created_at"))
    violations = quality.find_missing_values(
        events_with_date, ["user_id", "event_date"]
    )
    return violations.select("column_name", "event_id", "ingested_at")


def check_unique_load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys within each daily load, with row and distinct version counts."""
    loads = read_dataset(spark, data_dir, "daily_loads")
    return quality.repeated_keys(
        loads, ["event_date", "record_id"], ["status", "amount"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with an unknown event type."""
    events = read_dataset(spark, data_dir, "raw_user_events")
    violations = quality.find_unaccepted_values(events, "event_type", EVENT_TYPES)
    return violations.select("event_id", "ingested_at", "event_type")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned events and orders, whose user ID has no match in ``raw_users``."""
    child_records = union_all(
        read_dataset(spark, data_dir, table).select(
            lit(table).alias("child_table"), col(id_column).alias("child_id"), "user_id"
        )
        for table, id_column in (
            ("raw_user_events", "event_id"),
            ("migrated_orders", "order_id"),
        )
    )
    return quality.find_orphans(
        child_records, read_dataset(spark, data_dir, "raw_users"), ["user_id"]
    )


def check_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business rule violations by order date and region."""
    revenue = coalesce(F.sum("order_amount"), lit(0))
    rules = [
        quality.Rule("revenue_positive", revenue, lambda observed: observed <= 0),
        quality.build_no_violations_rule(
            "amount_not_negative", col("order_amount") < 0
        ),
        quality.build_no_violations_rule("item_count_positive", col("item_count") < 1),
    ]
    orders = read_dataset(spark, data_dir, "migrated_orders")
    orders_with_date = orders.withColumn("order_date", to_date("ordered_at"))
    return quality.find_failed_rules(
        orders_with_date, rules, by=["order_date", "region"]
    )
