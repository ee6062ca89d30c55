"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lead,
    lit,
    nullif,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from lakewright.execution import materialize
from lakewright.operators import keyed
from lakewright.operators.profiling import add_stream_time
from lakewright.operators.reconcile import KeyedComparison
from lakewright.plans.analytics import sales
from lakewright.plans.ingestion.changes import cdc_state_as_of
from lakewright.sources.datasets import read_dataset
from tests.support import assert_rows, list_data_files, get_executed_plan, to_tuples

CDC_SCHEMA = "id long, lsn long, partition_no int, record_offset long, op string, changed_ms long"


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so a few thousand rows are planned like a large dataset."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(30_000).select(key.alias("key"), xxhash64(row_id).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_aggregate_splits_skewed_partition(as_if_large, skewed, how):
    joined = keyed.join_per_key(skewed, skewed.groupBy("key").count(), ["key"], how)
    assert "skew=true" in get_executed_plan(joined)


def test_reconciliation_splits_skewed_partition_on_either_side(as_if_large, skewed):
    deduplicated = materialize(keyed.first_per_key(skewed, ["key"], ["value"]))
    for old, new in ((skewed, deduplicated), (deduplicated, skewed)):
        plan = get_executed_plan(
            KeyedComparison(old, new, ["key"], ["value"]).discrepancies()
        )
        assert re.search(r"skew=true.*Inner", plan) and "ReusedExchange" in plan


def test_reconciliation_scans_inputs_once_and_joins_only_mismatches(
    as_if_large, spark, data_dir
):
    old, new = (
        read_dataset(spark, data_dir, f"{side}_orders")
        for side in ("legacy", "migrated")
    )
    comparison = KeyedComparison(old, new, ["order_id"], ["status", "discount_pct"])
    mismatches = comparison.disputed_variants()
    assert get_executed_plan(mismatches).count("FileScan") == 2
    assert 0 < mismatches.count() < old.count() / 4


def test_lateness_report_scans_events_at_most_twice(as_if_large, spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # A third of the events share the same arrival timestamp.
    events = spark.range(9_000).selectExpr(
        "timestamp_seconds(id + hash(id) % 50) as created",
        "timestamp_seconds(if(id between 3000 and 5999, 3000, id)) as arrived",
    )
    actual = add_stream_time(
        events.mapInArrow(count_rows, events.schema), "created", "arrived"
    )
    window = Window.orderBy(unix_seconds("arrived")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    max_event_time = greatest("created", F.max("created").over(window))
    assert_rows(actual, to_tuples(events.withColumn("stream_time", max_event_time)))
    assert rows_read.value <= 2 * 9_000


def test_range_partitioned_lead_and_running_sum_match_window_functions(
    as_if_large, skewed
):
    window = Window.partitionBy("key").orderBy("value")
    amount = col("value") % 9
    with_next = keyed.with_offset_row(skewed, ["key"], ["value"], 1, "next")
    actual = keyed.with_running_sums(with_next, ["key"], ["value"], {"total": amount})
    expected = skewed.select(
        "*", lead("value").over(window), F.sum(amount).over(window)
    )
    assert_rows(
        actual.select("key", "value", "next.value", "total"), to_tuples(expected)
    )


def test_matching_duplicates_do_not_cause_join_explosion(spark):
    duplicates = spark.range(1_000_000).select(
        *((col("id") * 0).alias(name) for name in "kv")
    )
    comparison = KeyedComparison(duplicates, duplicates, ["k"], ["v"])
    assert comparison.discrepancies().isEmpty()
    assert comparison.summary().first().rows_in_both_by_pk == 10**12


def test_latest_per_key_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(keyed.latest_per_key(skewed, ["key"], ["value"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_range_partitioned_row_number_matches_window_function(
    as_if_large, frame, skewed
):
    df = skewed.select(
        nullif(col("key") % 5, lit(4)).alias("key"),
        timestamp_seconds(col("value") % 500).alias("time"),
        "value",
    )
    key_offsets = frame("key bigint, n bigint", (0, 100), (None, 100), (99, 7))
    numbered = keyed.row_number_per_key(
        df, ["key"], ["time", "value"], "n", key_offsets
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "value"))
    offset = when(col("key") > 0, 0).otherwise(100)
    assert_rows(numbered, to_tuples(df.withColumn("n", row_number + offset)))


def test_duplicate_rows_are_numbered_by_multiple_tasks(as_if_large, spark):
    duplicates = spark.range(30_000).select(
        *((col("id") * 0).alias(name) for name in "kv")
    )
    numbered = keyed.row_number_per_key(duplicates, ["k"], ["v"], "n")
    row_numbers, partition_ids = zip(
        *to_tuples(numbered.select("n", spark_partition_id()))
    )
    assert sorted(row_numbers) == list(range(1, 30_001)) and len(set(partition_ids)) > 1


@pytest.mark.parametrize("step", [-1, 2])
def test_windowed_and_range_partitioned_offset_rows_match(skewed, step):
    windowed, range_partitioned = (
        keyed.with_offset_row(
            skewed, ["key"], ["value"], step, "other", hot_keys=hot_keys
        )
        for hot_keys in (False, True)
    )
    columns = ["key", "value", col("other.value").alias("other_value")]
    assert_rows(windowed.select(columns), to_tuples(range_partitioned.select(columns)))


def test_skewed_partition_is_written_by_multiple_tasks(as_if_large, lake, skewed):
    df = skewed.withColumn("part", (col("key") != 1).cast("int"))
    lake.save("t", df, partition_by=["part"])
    small, hot = (
        len(list_data_files(lake.table_folder(f"t/part={part}"))) for part in (0, 1)
    )
    assert small == 1 and hot > 1


@pytest.mark.parametrize(
    "job", [sales.sales_count_by_region, sales.date_dimension_filter]
)
def test_date_filters_are_pushed_down_to_scan(spark, data_dir, job):
    plan = get_executed_plan(job(spark, data_dir))
    assert "GreaterThanOrEqual(ordered_at" in plan and "channel" not in plan


def test_cdc_record_is_parsed_once(spark, data_dir):
    assert get_executed_plan(cdc_state_as_of(spark, data_dir)).count("parseJson") == 1
