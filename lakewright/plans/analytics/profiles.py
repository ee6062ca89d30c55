"""Event profiling jobs for choosing a partition key and a watermark delay."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    unix_micros,
)

from lakewright.functions.times import time_bucket
from lakewright.operators import profiling
from lakewright.sources.datasets import read_dataset

WINDOW_SECONDS = 10
CANDIDATE_DELAY_SECONDS = (0, 5, 30, 300, 3600, 21_600, 86_400, 259_200)


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values per candidate partition key, with their row share."""
    keys = {
        name: col(name) for name in ("user_id", "session_id", "region", "event_type")
    }
    keys["user_session"] = concat("user_id", lit(":"), "session_id")
    return profiling.get_top_key_values(
        read_dataset(spark, data_dir, "raw_user_events"), keys
    )


def key_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, sessions and events per day."""
    events = read_dataset(spark, data_dir, "raw_user_events").dropna(
        subset=["created_at"]
    )
    events_with_date = events.withColumn("event_date", to_date("created_at"))
    keys = ["user_id", "session_id", "event_id"]
    return profiling.estimate_cardinality(events_with_date, keys, by=["event_date"])


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew per topic to identify topics that need rekeying."""
    return profiling.profile_partition_load(
        read_dataset(spark, data_dir, "topic_records")
    )


def _read_events_with_stream_time(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_dataset(spark, data_dir, "raw_user_events")
    events = events.select("event_id", "created_at", "ingested_at")
    return profiling.add_stream_time(events, "created_at", "ingested_at")


def _compute_watermark(delay_seconds: int) -> Column:
    return col("stream_time") - timedelta(seconds=delay_seconds)


def _is_window_closed(watermark: Column) -> Column:
    return time_bucket("created_at", WINDOW_SECONDS) < time_bucket(
        watermark, WINDOW_SECONDS
    )


def late_event_report(
    spark: SparkSession, data_dir: str, delay_seconds: int = 5
) -> DataFrame:
    """Return events that arrived behind the watermark, flagging those whose window had closed."""
    watermark = _compute_watermark(delay_seconds)
    late_events = _read_events_with_stream_time(spark, data_dir).filter(
        col("created_at") < watermark
    )
    return late_events.select(
        "event_id",
        "created_at",
        "ingested_at",
        watermark.alias("watermark"),
        (unix_micros(watermark) - unix_micros("created_at")).alias("behind_micros"),
        _is_window_closed(watermark).alias("window_closed"),
    )


def watermark_delay_losses(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Return an upper bound on the late events dropped for each candidate watermark delay."""

    def build_drop_stats(delay_seconds: int) -> Column:
        dropped_count = count_if(_is_window_closed(_compute_watermark(delay_seconds)))
        return struct(
            lit(delay_seconds).alias("delay_seconds"),
            dropped_count.alias("lost_events"),
            try_divide(dropped_count, count("*")).alias("lost_share"),
        )

    drop_stats = _read_events_with_stream_time(spark, data_dir).agg(
        array(*map(build_drop_stats, delays)).alias("losses")
    )
    return drop_stats.select(inline("losses"))
