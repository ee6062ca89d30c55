"""Incremental load strategies: append, merge and partition overwrite.

The example jobs simulate scheduled runs, each reading only the data available at its run time.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from lakewright.functions.times import start_of_day
from lakewright.lake import Lake
from lakewright.operators import incremental
from lakewright.operators.incremental import LOAD_NO
from lakewright.operators.keyed import latest_per_key
from lakewright.plans.modeling.snapshots import RECORD_KEY, RECORD_VERSION
from lakewright.sources.datasets import read_dataset

USERS_PER_BUCKET = 500_000


def append_new_events(events: DataFrame, lake: Lake) -> None:
    """Append events newer than the ``created_at`` high-water mark to ``event_log``.

    This is the cheapest strategy, but it has no lookback window and misses late-arriving events.
    """
    target = lake.table("event_log", partition_by=[LOAD_NO], rebalance=False)
    is_latest_load = col(LOAD_NO) == incremental.next_load_no(target) - 1
    batch = incremental.filter_after_high_water_mark(
        events, target, "created_at", predicates=[is_latest_load]
    )
    incremental.append_load(target, batch)


def reload_recent_days(events: DataFrame, lake: Lake) -> None:
    """Overwrite the latest ``daily_events`` partition and add newer ones, sorted by user."""
    target = lake.table(
        "daily_events", partition_by=["event_date"], sort_by=["user_id"]
    )
    dated_events = events.dropna(subset=["created_at"]).withColumn(
        "event_date", to_date("created_at")
    )
    batch = incremental.filter_after_high_water_mark(
        dated_events, target, "event_date", inclusive=True
    )
    target.overwrite_partitions(batch)


def merge_changed_users(
    profiles: DataFrame, lake: Lake, buckets: int | None = None
) -> None:
    """Upsert profiles newer than the ``updated_at`` high-water mark into ``users``.

    Only affected buckets are rewritten. The number of ``buckets`` is fixed on the first run.
    """
    estimate_bucket_count = incremental.bucket_count_estimator(
        profiles, USERS_PER_BUCKET
    )
    target = incremental.open_bucketed_table(
        lake, "users", buckets or estimate_bucket_count
    )
    changed_profiles = incremental.filter_after_high_water_mark(
        profiles, target, "updated_at"
    )
    batch = incremental.with_key_bucket(changed_profiles, ["user_id"], target)
    incremental.upsert_latest(target, batch, ["user_id"], ["updated_at", "email"])


def events_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only event log after the last three nightly runs of April 2025."""
    lake = Lake.scratch(spark, "events_append")
    columns = ["event_id", "user_id", "event_type", "created_at", "ingested_at"]
    events = read_dataset(spark, data_dir, "raw_user_events").select(*columns)
    for run_date in (date(2025, 4, 29), date(2025, 4, 30), date(2025, 5, 1)):
        append_new_events(
            events.filter(col("ingested_at") < start_of_day(run_date)), lake
        )
    return lake.read("event_log").select(*columns)


def events_insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily events after a load at noon on 28 April 2025 and a reload from that date on."""
    lake = Lake.scratch(spark, "events_overwrite")
    columns = ["event_id", "user_id", "event_type", "created_at"]
    events = read_dataset(spark, data_dir, "raw_user_events")
    initial_events = events.filter(
        col("ingested_at") < datetime(2025, 4, 28, 12, tzinfo=UTC)
    )
    for available_events in (initial_events, events):
        reload_recent_days(available_events.select(*columns), lake)
    return lake.read("daily_events").select("event_date", *columns)


def users_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users dimension after merges on the first of March, April and May 2025."""
    lake = Lake.scratch(spark, "users_merge")
    columns = ["user_id", "email", "updated_at"]
    profiles = read_dataset(spark, data_dir, "raw_users")
    for month in (3, 4, 5):
        available_profiles = profiles.filter(
            col("loaded_at") < start_of_day(date(2025, month, 1))
        )
        merge_changed_users(available_profiles.select(*columns), lake)
    return lake.read("users").select(*columns)


def records_merge_with_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 30 April 2025 load into ``records``, matching only the last week of partitions.

    Older partitions are pruned, so updating a record stored in one creates a duplicate key.
    """
    lake = Lake.scratch(spark, "records_merge")
    columns = ["record_id", "event_date", "status", "amount"]
    loads = read_dataset(spark, data_dir, "daily_loads").dropna(subset=list(RECORD_KEY))
    is_initial_load = col("event_date") < date(2025, 4, 30)
    target = lake.table("records", partition_by=["event_date"])
    for load in (loads.filter(is_initial_load), loads.filter(~is_initial_load)):
        batch = latest_per_key(load, RECORD_KEY, RECORD_VERSION).select(*columns)
        incremental.merge(
            target, batch, RECORD_KEY, [col("event_date") >= date(2025, 4, 23)]
        )
    return target.read().select(*columns)
