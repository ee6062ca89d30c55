"""Incremental events model: daily partition overwrites, with not-null tests, retention and tags."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from lakewright.execution import run_concurrently
from lakewright.functions.times import start_of_day
from lakewright.lake import Lake
from lakewright.operators import privacy, retention
from lakewright.operators.incremental import evolve_schema
from lakewright.operators.quality import count_nulls
from lakewright.sources.datasets import read_dataset

RETENTION_DAYS = 90
MODEL_COLUMNS = ("user_id", "session_id", "event_type", "properties", "created_at")
REQUIRED_COLUMNS = ("event_date", "user_id")
IDENTIFIER_COLUMNS = ("user_id", "session_id")

# Each run starts at 03:00 on the day after its run date.
RUN_DELAY = timedelta(days=1, hours=3)


def run_events_model(
    events_df: DataFrame,
    lake: Lake,
    run_date: date,
    full_refresh: bool = False,
    days_to_keep: int = RETENTION_DAYS,
    today: date | None = None,
) -> DataFrame:
    """Update ``user_events`` for ``run_date`` and return the run's ``not_null_tests`` results.

    An incremental run overwrites the ``run_date`` partition, even if the batch is empty, and adds
    any new source columns. A full refresh or initial run loads all dates through ``run_date``.
    """
    model_table = lake.table("user_events", partition_by=["event_date"])
    date_col = col("event_date")
    dated_df = events_df.withColumn("event_date", to_date("created_at"))
    # Tags are set last, so a table without them indicates an interrupted initial run.
    is_initialized = (
        model_table.exists() and privacy.DELETION_TAG in model_table.properties()
    )
    if full_refresh or not is_initialized:
        batch_df = dated_df.filter(date_col <= run_date)
        if retention.is_due(run_date, today):
            batch_df = batch_df.filter(
                date_col >= run_date - timedelta(days=days_to_keep)
            )
        write_batch = partial(model_table.overwrite, batch_df)
    else:
        batch_df = evolve_schema(
            model_table, dated_df.filter(date_col == run_date), "append_new_columns"
        )
        write_batch = partial(
            model_table.overwrite_partitions, batch_df, date_col == run_date
        )
    test_results_table = lake.table(
        "not_null_tests", partition_by=["run_date"], rebalance=False
    )
    null_counts_df = count_nulls(batch_df, REQUIRED_COLUMNS).withColumn(
        "run_date", lit(run_date)
    )
    run_concurrently(
        lake.spark,
        write_batch,
        partial(test_results_table.overwrite_partitions, null_counts_df),
    )

    retention.expire_rows(model_table, run_date, days_to_keep, today=today)
    model_table.set_properties(_build_policy_tags(days_to_keep))
    return test_results_table.read().filter(col("run_date") == run_date)


def _build_policy_tags(days_to_keep: int) -> dict[str, str]:
    column_tags = {
        f"column.{name}.{privacy.COLUMN_TAG}": privacy.USER_IDENTIFIER
        for name in IDENTIFIER_COLUMNS
    }
    table_tags = {
        "retention": f"{days_to_keep}d",
        privacy.DELETION_TAG: privacy.DELETION_ENABLED,
    }
    return table_tags | column_tags


def user_events_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events model after a full refresh for 27 April 2025 and three daily runs."""
    lake = Lake.scratch(spark, "events_model")
    events_df = read_dataset(spark, data_dir, "raw_user_events")
    for day in (27, 28, 29, 30):
        run_date = date(2025, 4, day)
        started_at = start_of_day(run_date) + RUN_DELAY
        ingested_df = events_df.filter(col("ingested_at") < started_at).select(
            *MODEL_COLUMNS
        )
        run_events_model(
            ingested_df, lake, run_date, full_refresh=day == 27, today=started_at.date()
        )
    return lake.read("user_events").select("event_date", *MODEL_COLUMNS)
