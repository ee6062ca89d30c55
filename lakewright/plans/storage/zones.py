"""Pipelines that load data through the raw, processed and curated zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, month, to_date, year

from lakewright.execution import cached, ensure_parallelism
from lakewright.functions.casts import parse_as
from lakewright.functions.money import total
from lakewright.lake import Lake
from lakewright.operators.keyed import first_per_key
from lakewright.sources.datasets import SCHEMAS, read_dataset
from lakewright.sources.files import JSON_OPTIONS, read_files


def refresh_zones(events: DataFrame, lake: Lake) -> None:
    """Rebuild ``raw_events``, ``processed_events`` and ``curated_daily_events`` in order.

    The processed zone is deduplicated by ``event_id``, keeping the earliest ingested record.
    Events with a null ``user_id`` or ``created_at`` are written to ``incomplete_events`` instead.
    """
    raw = lake.save("raw_events", events, file_format="json", options=JSON_OPTIONS)

    is_complete = col("user_id").isNotNull() & col("created_at").isNotNull()
    with cached(first_per_key(raw, ["event_id"], ["ingested_at"])) as deduped:
        complete = deduped.filter(is_complete).withColumn(
            "event_date", to_date("created_at")
        )
        processed = lake.save("processed_events", complete, partition_by=["event_date"])
        lake.save("incomplete_events", deduped.filter(~is_complete))

    daily_metrics = processed.groupBy("event_date", "event_type").agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("user_count"),
        total("amount").alias("total_amount"),
    )
    lake.save("curated_daily_events", daily_metrics)


def curate_order_exports(csv_folder: str, lake: Lake) -> DataFrame:
    """Load CSV order exports into ``curated_orders``, partitioned by year and month.

    Rows are sorted by product and order time. Unparseable values become null; the row is kept.
    """
    exports = read_files(lake.spark, csv_folder, SCHEMAS["legacy_orders"], "csv")
    orders = (
        exports.withColumn("ordered_at", parse_as(col("order_time"), "timestamp"))
        .withColumns({"year": year("ordered_at"), "month": month("ordered_at")})
        .drop("order_time")
    )
    layout = {
        "partition_by": ["year", "month"],
        "sort_by": ["product_id", "ordered_at"],
    }
    return lake.save("curated_orders", orders, **layout)


def lake_zones_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three zones from the events and return the curated daily metrics."""
    lake = Lake.scratch(spark, "zones")
    refresh_zones(
        ensure_parallelism(read_dataset(spark, data_dir, "raw_user_events")), lake
    )
    return lake.read("curated_daily_events")
