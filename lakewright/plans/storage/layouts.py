"""Event layouts that reduce the number of files scanned: partitioning, sizing and clustering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, regexp_extract, to_date

from lakewright.execution import run_concurrently
from lakewright.functions.money import total
from lakewright.functions.text import null_if_empty
from lakewright.lake import Lake
from lakewright.operators.keyed import union_all
from lakewright.operators.layout import planned_files, row_position_hash, z_order
from lakewright.sources.datasets import read_dataset
from lakewright.sources.files import read_files, write_files

FIXED_FILE_COUNT = 10
CLUSTERED_FILE_COUNT = 16


def events_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by date and region, and return totals per partition."""
    output_dir = Lake.scratch(spark, "events_partitioned").folder("events")
    events = read_dataset(spark, data_dir, "raw_user_events").withColumns(
        {"event_date": to_date("created_at"), "region": null_if_empty("region")}
    )
    write_files(events, output_dir, partition_by=["event_date", "region"])
    return (
        read_files(spark, output_dir, events.schema)
        .groupBy("event_date", "region")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_ids"),
            total("amount").alias("total_amount"),
        )
    )


def events_sized_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as files of about 128 MB and as ten files, and return stats for each."""
    lake = Lake.scratch(spark, "events_sized")
    events = read_dataset(spark, data_dir, "raw_user_events")

    def write(strategy: str, num_files: int) -> DataFrame:
        write_files(
            events.repartition(num_files), lake.folder(strategy), maxRecordsPerFile=0
        )
        written = read_files(spark, lake.folder(strategy), events.schema)
        return written.agg(
            lit(strategy).alias("sizing"),
            lit(num_files).cast("long").alias("planned_files"),
            count("*").alias("row_count"),
            total("amount").alias("total_amount"),
            lit(len(written.inputFiles())).cast("long").alias("written_files"),
        )

    file_counts = {
        "estimated": planned_files(events.count()),
        "fixed": FIXED_FILE_COUNT,
    }
    return union_all(
        run_concurrently(
            spark, *(partial(write, *args) for args in file_counts.items())
        )
    )


def events_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the events by user and timestamp, and return each event's output file number."""
    output_dir = Lake.scratch(spark, "events_clustered").folder("events")
    events = read_dataset(spark, data_dir, "raw_user_events")
    clustered = z_order(
        events, ["user_id", "created_at"], CLUSTERED_FILE_COUNT, row_position_hash()
    )
    write_files(clustered, output_dir, maxRecordsPerFile=0)
    file_no = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    written = read_files(spark, output_dir, events.schema)
    return written.select("event_id", "user_id", "created_at", file_no.alias("file_no"))
