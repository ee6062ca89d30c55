"""Tests for managed table partitioning, rewrites and failure recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lakewright import Table
from tests.support import assert_rows, list_data_files

ROWS = "id int, part string"


def test_columns_are_matched_by_name(lake, frame):
    table = lake.table("t")
    table.append(frame("a int, b int", (1, 2)))
    table.append(frame("extra int, B int, a int", (0, 4, 3)))
    assert_rows(table.read(), [(1, 2), (3, 4)])
    with pytest.raises(ValueError, match="lack target columns: b"):
        table.append(frame("a int", (5,)))


def test_special_partition_values_can_be_listed_read_and_dropped(lake, frame):
    values = [
        None,
        "n/a",
        "a+b %20",
        " x ",
        "it's\\",
        "Übersicht😀",
        "a=b",
        "A",
        "a",
        "NULL",
    ]
    table = lake.table("t", partition_by=["part"])
    table.overwrite(frame(ROWS, *enumerate(values)))
    assert table.partitions() == set(zip(values))
    assert_rows(
        table.read_partitions(set(zip(values[:-1]))), list(enumerate(values[:-1]))
    )
    table.drop_partitions(set(zip(values[:-1])))
    assert_rows(table.read(), [(9, "NULL")])
    assert len(list_data_files(lake.table_folder("t"))) == 1


def test_overwrite_partitions_clears_only_partitions_in_scope(lake, frame):
    table = lake.table("t", partition_by=["part"])
    table.overwrite(frame(ROWS, (1, "a"), (2, "b"), (3, "c")))
    out_of_scope_files = list_data_files(lake.table_folder("t/part=c"))
    table.overwrite_partitions(frame(ROWS, (4, "a")), scope=col("part") < "c")
    assert_rows(table.read(), [(4, "a"), (3, "c")])
    assert list_data_files(lake.table_folder("t/part=c")) == out_of_scope_files


def test_empty_string_overwrites_null_partition(lake, frame):
    table = lake.table("t", partition_by=["part"])
    for row_id in (1, 2):
        table.overwrite_partitions(frame(ROWS, (row_id, "")), scope=lit(True))
    assert_rows(table.read(), [(2, None)])


def test_table_created_outside_lake_is_not_modified(lake, frame):
    frame(ROWS, (1, "a")).write.partitionBy("part").saveAsTable(lake.qualified("t"))
    table = lake.table("t", partition_by=["part"])
    df = frame(ROWS, (2, "b"))
    for operation, argument in (
        (table.overwrite, df),
        (table.overwrite_partitions, df),
        (table.drop_partitions, {("a",)}),
    ):
        with pytest.raises(ValueError, match="no lake table"):
            operation(argument)
    assert_rows(table.read(), [(1, "a")])


def test_rows_are_sorted_within_files(spark, lake):
    df = spark.range(500).select(
        F.hash("id").alias("value"), (col("id") % 2).alias("part")
    )
    lake.save("t", df, partition_by=["part"], sort_by=["value"])
    paths = list_data_files(lake.table_folder("t"))
    values_per_file = [pq.read_table(path)["value"].to_pylist() for path in paths]
    assert len(values_per_file) == 2
    assert all(values == sorted(values) for values in values_per_file)


def test_task_retry_after_partial_write_creates_no_duplicates(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(50_000, numPartitions=2)
    table = lake.table("t", partition_by=["part"], rebalance=False)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    table.overwrite_partitions(flaky_df.withColumn("part", lit(0)))
    assert_rows(table.read().agg(count("*"), count_distinct("id")), [(50_000, 50_000)])


def test_rewrite_failure_during_computation_leaves_table_unchanged(lake, frame):
    table = lake.table("t", partition_by=["part"])
    table.overwrite(frame(ROWS, (0, "a"), (2, "b")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.rewrite(table.read().withColumn("id", 1 / col("id")), table.partitions())
    table = lake.table("t", partition_by=["part"])
    assert_rows(table.read(), [(0, "a"), (2, "b")])
    table.rewrite(table.read().filter("id > 0"), table.partitions())
    assert_rows(table.read(), [(2, "b")])


def test_rewrite_interrupted_after_deleting_files_is_recovered_on_open(
    lake, frame, monkeypatch
):
    def drop_partition_and_interrupt(table, **plan):
        table.drop_partitions({("a",)})
        raise KeyboardInterrupt

    table = lake.table("t", partition_by=["part"])
    table.overwrite(frame(ROWS, (1, "a"), (2, "a"), (3, "b"), (4, "c")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_apply_staged", drop_partition_and_interrupt)
        table.rewrite(table.read().filter("id = 2"), {("a",), ("b",)})
    with pytest.raises(RuntimeError, match="unfinished rewrite"):
        table.rewrite(table.read(), {("c",)})

    assert_rows(lake.table("t", partition_by=["part"]).read(), [(2, "a"), (4, "c")])
    assert [entry.name for entry in lake.spark.catalog.listTables(lake.database)] == [
        "t"
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_rebuild_preserves_existing_rows(spark, lake, frame, partition_by):
    lake.save("t", frame(ROWS, (1, "a"), (2, "b")), partition_by=partition_by)
    failing_df = spark.range(5_000).selectExpr(
        "int(1 / (4999 - id)) as id", "'a' as part"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.save("t", failing_df, partition_by=partition_by)
    assert_rows(lake.read("t"), [(1, "a"), (2, "b")])
    assert_rows(
        lake.save("t", frame(ROWS, (3, "c")), partition_by=partition_by), [(3, "c")]
    )
