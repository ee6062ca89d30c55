"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit
from pyspark.sql.streaming import DataStreamWriter

from lakewright import Lake
from lakewright.plans.realtime import sequences, topics
from lakewright.plans.realtime import sql as expected
from lakewright.sources.datasets import stream_dataset
from lakewright.sources.topics import TopicFolder
from lakewright.streaming import sinks, stateful
from tests.support import assert_rows, assert_same_rows, at, run_sql, to_tuples

START = at("2025-01-01")


def make_event(event_id, user_id, created_minute, ingested_minute, **extra_fields):
    """Build an event row with timestamps given as minute offsets from START."""
    return dict(
        event_id=event_id,
        user_id=user_id,
        created_at=(
            None
            if created_minute is None
            else START + timedelta(minutes=created_minute)
        ),
        ingested_at=START + timedelta(minutes=ingested_minute),
        **extra_fields,
    )


def record(offset, payload, minute=0, topic="events_by_country"):
    return dict(
        topic=topic,
        partition_no=0,
        record_offset=offset,
        record_value=(
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        record_ts=START + timedelta(minutes=minute),
    )


@pytest.fixture
def unruly_events(own_data):
    """Generate events with a hot key, ties, duplicates, redeliveries, nulls and boundary delays."""
    rng = random.Random(0)
    rows = {}
    for _ in range(150):
        event_id = rng.randrange(100)
        ingested = 10 * rng.randrange(60)
        delay = rng.choice([None, -90, 0, 0, 30, 60, 61, 400])
        user_id = rng.choice(["busy", "busy", "busy", "Busy", "", None])
        created = None if delay is None else ingested - delay
        amount = rng.choice([None, Decimal("1.10")])
        rows[event_id, ingested] = make_event(
            event_id, user_id, created, ingested, amount=amount
        )
    return own_data(raw_user_events=[*rows.values(), *list(rows.values())[:20]])


@pytest.fixture
def surviving_a_crash(monkeypatch):
    """Yield a wrapper that crashes a job once in its second batch and then restarts it.

    The crash occurs after the batch writes and compacts its logs, before the checkpoint commit.
    """
    monkeypatch.setattr(sinks, "FOLD_EVERY", 1)
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = []

    def foreach_batch_with_crash(writer, batch_fn):
        def process_batch(batch_df, batch_id):
            batch_fn(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise OSError("crash before the progress is saved")

        return original_foreach_batch(writer, process_batch)

    def run_with_restart(job, stream, lake):
        try:
            job(stream, lake)
        except StreamingQueryException:
            job(stream, lake)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    yield lambda job: partial(run_with_restart, job)
    assert crashed_batch_ids


def test_single_row_batch_writes_one_state_row(spark, lake):
    running_count = stateful.RunningCount(lake, "counted", ["id"], ["time"])
    for batch_id, num_keys in enumerate([200_000, 1]):
        running_count(spark.range(num_keys).withColumn("time", lit(batch_id)), batch_id)
    assert_rows(lake.read("counted__counts").filter("batch_id = 1"), [(0, 1, 1)])
    assert_rows(
        lake.read("counted").filter("batch_id = 1").select("running_count"), [(2,)]
    )


def test_count_windows_log_incrementally_and_evict_completed_windows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 3)
    windows = stateful.CountWindows(
        lake, "threes", ["id"], ["time"], 3, [F.sum("time").alias("sum")]
    )
    for batch_id, num_keys in enumerate([50_000, 1, 1]):
        windows(spark.range(num_keys).withColumn("time", lit(batch_id)), batch_id)
    state_counts_df = lake.read("threes__begun").groupBy("batch_id").count()
    assert_rows(state_counts_df, [(0, 50_000), (1, 1), (2, 1)])
    windows(spark.range(1).withColumn("time", lit(3)), 3)
    assert_rows(
        lake.read("threes__begun").groupBy("batch_id").count(), [(2, 49_999), (3, 1)]
    )
    assert_rows(lake.read("threes"), [(0, 1, 3, 2)])


def test_reorder_buffer_logs_and_emits_each_row_once(lake, dataset, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 4)
    order_by = sequences.EVENT_ORDER
    delay = timedelta(hours=1)
    buffer = stateful.ReorderBuffer(
        lake, "sorted", ["user_id"], order_by, "ingested_at", delay
    )
    batches = [
        [],
        [
            make_event(1, "a", 30, 30),
            make_event(2, "a", 10, 30),
            make_event(3, "a", 20, 30),
        ],
        [make_event(4, "a", 25, 80)],
        [],
        [make_event(5, "a", 200, 200)],
    ]
    for batch_id, rows in enumerate(batches[:-1]):
        buffer(dataset("raw_user_events", *rows), batch_id)
    assert_rows(lake.read("sorted__held").groupBy("batch_id").count(), [(1, 3), (2, 1)])
    buffer(dataset("raw_user_events", *batches[-1]), 4)
    assert_rows(lake.read("sorted__held").groupBy("batch_id").count(), [(3, 3), (4, 1)])
    emitted_df = lake.read("sorted").select("seq_no", "event_id", "batch_id")
    assert_rows(emitted_df, [(1, 2, 2), (2, 3, 4), (3, 4, 4), (4, 1, 4)])


def test_horizon_bounds_deduplication_state(spark, lake, own_data):
    rows = [record(1, None), record(1, None), record(2, None, minute=600)]
    stream = stream_dataset(spark, own_data(topic_records=rows), "topic_records")
    query = topics.relay_events(stream, lake, horizon=timedelta(hours=1))
    assert lake.read("unrelayed_records").count() == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_job_with_trigger_interval_keeps_running(spark, lake, dataset):
    def append_record(offset):
        df = dataset("topic_records", record(offset, {"event_type": ""}))
        df.write.mode("append").parquet(lake.folder("topic_records.parquet"))

    append_record(1)
    stream = stream_dataset(spark, lake.root, "topic_records")
    query = topics.validate_events(stream, lake, interval="1 second")
    try:
        query.processAllAvailable()
        append_record(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        lake.read("rejected_records").select("reason"), [("bad_event_type",)] * 2
    )


def test_rekeying_assigns_one_partition_per_user_without_skew(spark, data_dir):
    rekeyed_df = topics.stream_rekey_by_user(spark, data_dir)
    actual = rekeyed_df.drop("target_partition").toArrow()
    assert_same_rows(actual, run_sql(expected.REKEYED_RECORDS_SQL, data_dir))
    partitions_by_key = defaultdict(set)
    for key, partition in to_tuples(
        rekeyed_df.select("record_key", "target_partition")
    ):
        partitions_by_key[key].add(partition)
    key_counts = Counter(partition for (partition,) in partitions_by_key.values())
    assert (
        set(key_counts) == set(range(12))
        and max(key_counts.values()) < 2 * len(partitions_by_key) / 12
    )


def test_rekeying_uses_custom_partitioner_and_restart_is_idempotent(
    spark, lake, own_data
):
    payloads = [{"user_id": user_id, "event_type": ""} for user_id in ("", "ü", 5)]
    rows = [record(offset, payload) for offset, payload in enumerate(payloads)]
    stream = stream_dataset(spark, own_data(topic_records=rows), "topic_records")
    topic_folder = TopicFolder(lake.folder("topics"))
    for _ in range(2):
        topics.rekey_by_user(
            stream, topic_folder, lake, partition_rule=lambda key, _: length(key)
        )
    produced_df = topic_folder.read(spark, "user_id string", ["partition_no int"])
    assert_rows(
        produced_df.select("value.user_id", "partition_no"), [("", 0), ("ü", 2)]
    )


def test_batch_is_not_republished_after_checkpoint_loss(spark, lake, own_data):
    rows = [
        make_event(1, "ü", 0, 0, event_type="t", session_id=""),
        make_event(2, "", 0, 0, event_type="t"),
    ]
    stream = stream_dataset(spark, own_data(raw_user_events=rows), "raw_user_events")
    topic_folder = TopicFolder(lake.folder("topics"))
    first_query = topics.publish_events(stream, topic_folder, lake)
    assert first_query.lastProgress.observedMetrics["validation"]["rejected_rows"] == 1

    topics.publish_events(stream, topic_folder, Lake.scratch(spark, "lost_progress"))
    keys_df = topic_folder.read(spark, "event_id bigint").select(
        "topic", col("record_key").cast("string")
    )
    assert_rows(keys_df, [("user-events", "ü"), ("session-events", "ü:")])


def test_schema_drift_compares_adjacent_versions_by_most_frequent_type(spark, own_data):
    payloads = [
        {
            "schema_version": 1,
            "event_type": "a",
            "size": 1,
            "gone": True,
            "never": None,
        },
        {"schema_version": 1, "event_type": "", "size": "1"},
        {"schema_version": 5, "event_type": "A", "size": "1", "Gone": []},
        {"schema_version": "6", "ignored": 1},
    ]
    rows = [record(offset, payload) for offset, payload in enumerate(payloads)]
    assert_rows(
        topics.event_schema_drift(spark, own_data(topic_records=[*rows, rows[1]])),
        [
            (1, 5, "type_changed", "size", "number", "string", True),
            (1, 5, "field_removed", "gone", "boolean", None, True),
            (1, 5, "field_added", "Gone", None, "array", False),
            (1, 5, "value_removed", "a", None, None, True),
            (1, 5, "value_added", "A", None, None, False),
        ],
    )
