"""Stateful streaming jobs that depend on event arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.money import total
from lakewright.lake import Lake
from lakewright.sources.datasets import read_dataset
from lakewright.streaming import stateful
from lakewright.streaming.replay import replay
from lakewright.streaming.runner import run_stream

USER_KEY = ["user_id"]
ARRIVAL_TIME = "ingested_at"
ARRIVAL_ORDER = (ARRIVAL_TIME, "event_id")
EVENT_ORDER = ("created_at", "event_id")


def drop_redeliveries(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events by ``event_id``, writing the first delivery to ``unique_events``."""
    writer = stateful.create_dedup_sink(
        events, lake, "unique_events", "event_id", ARRIVAL_TIME
    )
    return run_stream(writer, lake, "unique_events", interval)


def count_per_user(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each event to ``counted_events`` with a running count per user."""
    batch_handler = stateful.RunningCount(
        lake, "counted_events", USER_KEY, ARRIVAL_ORDER
    )
    writer = events.dropna(subset=USER_KEY).writeStream.foreachBatch(batch_handler)
    return run_stream(writer, lake, "counted_events", interval)


def summarize_every(
    events: DataFrame, lake: Lake, size: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Aggregate tumbling windows of ``size`` events per user into ``count_windows``."""
    aggregations = [
        min_by("event_id", "row_no").alias("first_event_id"),
        max_by("event_id", "row_no").alias("last_event_id"),
        max_by(ARRIVAL_TIME, "row_no").alias("fired_at"),
        total("amount").alias("total_amount"),
    ]
    batch_handler = stateful.CountWindows(
        lake, "count_windows", USER_KEY, ARRIVAL_ORDER, size, aggregations
    )
    writer = events.dropna(subset=USER_KEY).writeStream.foreachBatch(batch_handler)
    return run_stream(writer, lake, "count_windows", interval)


def release_in_order(
    events: DataFrame,
    lake: Lake,
    allowed_delay: timedelta = timedelta(hours=1),
    interval: str | None = None,
) -> StreamingQuery:
    """Write each user's events to ``ordered_events`` by event time, after ``allowed_delay``."""
    table_name = "ordered_events"
    batch_handler = stateful.ReorderBuffer(
        lake, table_name, USER_KEY, EVENT_ORDER, ARRIVAL_TIME, allowed_delay
    )
    return run_stream(
        events.writeStream.foreachBatch(batch_handler), lake, table_name, interval
    )


def _read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_user_events").select(*columns)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and deduplicate events, keeping the first delivery of each."""
    lake = Lake.scratch(spark, "unique_events")
    columns = (
        "event_id",
        "user_id",
        "event_type",
        "amount",
        "created_at",
        ARRIVAL_TIME,
    )
    replay(
        _read_events(spark, data_dir, *columns), ARRIVAL_TIME, lake, drop_redeliveries
    )
    return lake.read("unique_events").select(*columns)


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and compute a running count per user in arrival order."""
    lake = Lake.scratch(spark, "counted_events")
    replay(
        _read_events(spark, data_dir, *USER_KEY, *ARRIVAL_ORDER),
        ARRIVAL_TIME,
        lake,
        count_per_user,
    )
    return lake.read("counted_events").select(
        *USER_KEY, "running_count", "event_id", ARRIVAL_TIME
    )


def stream_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and aggregate each complete ten-event window per user."""
    lake = Lake.scratch(spark, "count_windows")
    events = _read_events(spark, data_dir, *USER_KEY, *ARRIVAL_ORDER, "amount")
    replay(events, ARRIVAL_TIME, lake, summarize_every)
    return lake.read("count_windows").select(
        *USER_KEY,
        "window_no",
        "first_event_id",
        "last_event_id",
        "fired_at",
        "total_amount"
    )


def stream_ordered_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and reorder them by event time per user, allowing one hour of lateness."""
    lake = Lake.scratch(spark, "ordered_events")
    events = _read_events(spark, data_dir, *USER_KEY, *EVENT_ORDER, ARRIVAL_TIME)
    replay(events, ARRIVAL_TIME, lake, release_in_order, clock=ARRIVAL_TIME)
    return lake.read("ordered_events").select(
        *USER_KEY, "seq_no", "event_id", "created_at"
    )
