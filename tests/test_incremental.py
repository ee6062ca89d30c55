"""Tests for incremental load strategies, the daily model and daily snapshots."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from lakewright.operators import incremental
from lakewright.plans.modeling import snapshots, strategies
from lakewright.plans.modeling.daily_model import run_events_model
from tests.support import assert_rows, at, list_data_files

ROWS = "id int, note string, day int"


def april(day):
    return date(2025, 4, day)


@pytest.fixture
def target(lake, frame):
    table = lake.table("t", partition_by=["day"])
    table.overwrite(frame(ROWS, (1, "a", 1), (2, "b", 2), (3, None, 3), (4, "d", 3)))
    return table


def test_append_loads_only_newer_events_and_is_idempotent(lake, frame):
    schema = "event_id int, created_at timestamp"
    initial = [(1, at("2025-04-02 00:00:00.000001")), (2, None)]
    late_row = (3, initial[0][1])
    new_row = (4, at("2025-04-02 00:00:00.000002"))
    for source_rows in (
        [],
        initial,
        [*initial, late_row, new_row],
        [*initial, late_row, new_row],
    ):
        strategies.append_new_events(frame(schema, *source_rows), lake)
    assert_rows(
        lake.read("event_log").select("event_id", "load_no"), [(1, 1), (2, 1), (4, 2)]
    )


def test_merge_moves_rows_across_partitions_and_respects_predicates(
    lake, frame, target
):
    original_files = list_data_files(lake.table_folder("t/day=1"))
    batch_df = frame(ROWS, (1, "x", 4), (2, None, 4), (5, "y", 4))
    for _ in range(2):
        incremental.merge(target, batch_df, ["id"], [col("day") >= 2])
    unchanged_rows = [(1, "a", 1), (3, None, 3), (4, "d", 3)]
    assert_rows(
        target.read(), [*unchanged_rows, (1, "x", 4), (2, None, 4), (5, "y", 4)]
    )
    assert target.partitions() == {("1",), ("3",), ("4",)}
    assert list_data_files(lake.table_folder("t/day=1")) == original_files


def test_merge_prunes_partitions_outside_predicates(lake, frame, target):
    (pruned_file,) = list_data_files(lake.table_folder("t/day=1"))
    pruned_file.write_bytes(b"corrupted on purpose: reading this file would fail")
    incremental.merge(target, frame(ROWS, (4, "x", 3)), ["id"], [col("day") >= 2])
    assert_rows(target.read().filter("day = 3"), [(3, None, 3), (4, "x", 3)])


def test_replace_where_keeps_rows_when_predicate_is_null(frame, target):
    predicates = [(col("day") == 2) | (col("day") == 3), col("note") != "a"]
    batch_df = frame("extra int, day int, note string, id int", (0, 3, "z", 9))
    incremental.replace_where(target, batch_df, predicates)
    assert_rows(target.read(), [(1, "a", 1), (3, None, 3), (9, "z", 3)])
    incremental.replace_where(target, frame(ROWS), predicates)
    assert_rows(target.read(), [(1, "a", 1), (3, None, 3)])


def test_replace_where_rejects_invalid_batches(frame, target):
    with pytest.raises(ValueError, match="outside the predicates"):
        incremental.replace_where(
            target, frame(ROWS, (9, "z", None)), [col("day") == 3]
        )
    with pytest.raises(ValueError, match="lack target columns: note"):
        incremental.replace_where(
            target, frame("id int, day int", (9, 3)), [col("day") == 3]
        )
    assert target.read().count() == 4


@pytest.mark.parametrize(
    "policy, expected",
    [
        ("ignore", [(1, "a", 1), (9, None, 1)]),
        ("append_new_columns", [(1, "a", None, 1), (9, None, 7, 1)]),
        ("sync_all_columns", [(1, None, 1), (9, 7, 1)]),
    ],
)
def test_evolve_schema_applies_policy(frame, target, policy, expected):
    batch_df = frame("day int, size int, id int", (1, 7, 9))
    target.append(incremental.evolve_schema(target, batch_df, policy))
    assert_rows(target.read().filter("day = 1"), expected)


def test_evolve_schema_fail_policy_reports_column_differences(frame, target):
    with pytest.raises(incremental.SchemaChangeError, match=r"\['size'\].*\['note'\]"):
        incremental.evolve_schema(target, frame("day int, size int, id int"), "fail")


def test_delete_where_rewrites_only_partially_matched_partitions(lake, target):
    original_files = list_data_files(lake.table_folder("t/day=1"))
    assert incremental.delete_where(target, col("note") > "a") == (2, 2)
    assert_rows(target.read(), [(1, "a", 1), (3, None, 3)])
    assert list_data_files(lake.table_folder("t/day=1")) == original_files
    assert len(list_data_files(lake.folder("tables"))) == 2


def test_daily_model_applies_overwrite_schema_evolution_retention_and_tags(lake, frame):
    schema = "user_id string, created_at timestamp"
    history = [("a", at("2025-04-01")), (None, at("2025-04-02 23:59:59")), ("c", None)]
    null_counts_df = run_events_model(
        frame(schema, *history), lake, april(2), days_to_keep=1
    )
    assert_rows(null_counts_df, [("event_date", 0, april(2)), ("user_id", 1, april(2))])

    evolved_df = frame(f"device string, {schema}", ("phone", "d", at("2025-04-03")))
    run_events_model(evolved_df, lake, april(3), days_to_keep=1)
    model = lake.table("user_events")
    columns = ["event_date", "user_id", "device"]
    assert_rows(
        model.read().select(*columns),
        [(april(2), None, None), (april(3), "d", "phone")],
    )
    assert not list_data_files(lake.table_folder("user_events/event_date=2025-04-01"))
    expected_tags = {
        "retention": "1d",
        "column.user_id.gdpr_column_type": "user_identifier",
    }
    assert expected_tags.items() <= model.properties().items()

    run_events_model(frame(schema), lake, april(3), days_to_keep=0, today=april(2))
    assert_rows(model.read().select(*columns), [(april(2), None, None)])


def load(record_id, status, day, loaded=None, amount=None):
    time_fields = dict(
        event_date=april(day), loaded_at=at(f"2025-04-{loaded or day:02} 22:00")
    )
    return dict(record_id=record_id, status=status, amount=amount, **time_fields)


def snapshot_rows(lake, *extra_columns):
    return lake.read("record_snapshots").select(
        F.day("event_date"), "record_id", "status", *extra_columns
    )


def test_daily_snapshot_needs_only_current_load_and_adds_new_columns(lake, dataset):
    day1_df = dataset("daily_loads", load(1, "a", 1), load(2, "b", 1))
    snapshots.run_daily_snapshot(day1_df, lake, april(1))
    rows = [load(2, "z", 2), load(2, None, 2, amount=Decimal(1)), load(None, "c", 2)]
    day2_df = dataset("daily_loads", *rows).withColumn("colour", lit("red"))
    for _ in range(2):
        key_violations_df = snapshots.run_daily_snapshot(day2_df, lake, april(2))
    assert_rows(key_violations_df, [(None, 1, april(2)), (2, 2, april(2))])
    expected = [
        (1, 1, "a", None),
        (1, 2, "b", None),
        (2, 1, "a", None),
        (2, 2, None, "red"),
    ]
    assert_rows(snapshot_rows(lake, "colour"), expected)


def test_daily_snapshot_uses_load_history_after_skipped_day(lake, dataset):
    loads_df = dataset("daily_loads", load(1, "a", 1), load(2, "b", 2), load(3, "c", 4))
    for day in (1, 3):
        snapshots.run_daily_snapshot(loads_df, lake, april(day))
    assert_rows(snapshot_rows(lake), [(1, 1, "a"), (3, 1, "a"), (3, 2, "b")])
    snapshots.run_daily_snapshot(loads_df, lake, april(2), full_refresh=True)
    assert_rows(snapshot_rows(lake), [(2, 1, "a"), (2, 2, "b")])


def test_late_arriving_loads_apply_only_within_lookback_window(lake, dataset):
    rows = [
        load(1, "new", 2),
        load(1, "old", 1, loaded=3),
        load(2, "late", 1, loaded=9),
    ]
    loads_df = dataset("daily_loads", *rows)
    snapshots.backfill_snapshots(loads_df, lake, april(1), april(3), as_known_then=True)
    assert_rows(snapshot_rows(lake), [(2, 1, "new"), (3, 1, "new")])
    snapshots.rebuild_recent_snapshots(loads_df, lake, april(3), lookback_days=1)
    assert_rows(snapshot_rows(lake), [(2, 1, "new"), (3, 1, "new"), (3, 2, "late")])


def test_failed_full_refresh_preserves_existing_snapshots(lake, dataset):
    loads_df = dataset(
        "daily_loads", dict(record_id=1, status="new", event_date=april(1))
    )
    snapshots.run_daily_snapshot(loads_df, lake, april(1), full_refresh=True)
    failing_df = loads_df.repartition(2).withColumn(
        "status", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        snapshots.run_daily_snapshot(failing_df, lake, april(2), full_refresh=True)
    assert_rows(
        lake.read("record_snapshots").select("event_date", "status"),
        [(april(1), "new")],
    )


def test_small_merge_rewrites_few_files_and_rejects_bucket_count_change(spark, lake):
    def make_users(count, epoch_seconds):
        return spark.range(count).selectExpr(
            "string(id) as user_id",
            "'' as email",
            f"timestamp_seconds({epoch_seconds}) as updated_at",
        )

    strategies.merge_changed_users(make_users(5_000, 1), lake, buckets=40)
    original_files = list_data_files(lake.table_folder("users"))
    strategies.merge_changed_users(make_users(5, 2), lake)
    assert (
        len(original_files) == 40
        and 35 <= len(original_files & list_data_files(lake.table_folder("users"))) < 40
    )
    with pytest.raises(ValueError, match="buckets = 40, not 16"):
        strategies.merge_changed_users(make_users(5, 3), lake, buckets=16)
    assert lake.read("users").count() == 5_000


def test_bucket_count_scales_with_initial_load_size(spark):
    assert [
        incremental.bucket_count_estimator(spark.range(row_count), 10)()
        for row_count in (0, 5_001)
    ] == [64, 501]
