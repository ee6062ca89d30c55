"""Daily snapshots of an API that reports only the records created or changed each day."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, to_date

from lakewright.execution import run_concurrently
from lakewright.functions.logic import any_of
from lakewright.functions.times import start_of_day
from lakewright.lake import Lake
from lakewright.operators.incremental import evolve_schema
from lakewright.operators.snapshots import (
    SNAPSHOT_DATE,
    build_snapshot_from_history,
    build_snapshot_from_previous,
    build_snapshot_range,
)
from lakewright.sources.datasets import read_dataset
from lakewright.sources.tables import Table

RECORD_KEY = ("record_id",)

# The row that sorts highest on these columns is a record's latest version.
# The last two columns are only tiebreakers.
RECORD_VERSION = (SNAPSHOT_DATE, "loaded_at", "amount", "status")

_RESULT_COLUMNS = (SNAPSHOT_DATE, "record_id", "status", "amount")


def run_daily_snapshot(
    loads: DataFrame, lake: Lake, run_date: date, full_refresh: bool = False
) -> DataFrame:
    """Write one day of ``record_snapshots`` and return the null and duplicate keys in its load.

    An incremental run reads only that day's load and the previous day's snapshot, falling back to
    the full history if that snapshot is missing. A full refresh always rebuilds from the full
    history and drops all other partitions.
    """
    table = _get_snapshot_table(lake)
    date_col = col(SNAPSHOT_DATE)
    valid_df = loads.dropna(subset=list(RECORD_KEY))
    is_previous_day = date_col == run_date - timedelta(days=1)
    if not full_refresh and table.exists() and table.partitions(is_previous_day):
        changes_df = valid_df.filter(date_col == run_date)
        previous_df = table.read().filter(is_previous_day)
        snapshot_df = build_snapshot_from_previous(
            changes_df, previous_df, RECORD_KEY, RECORD_VERSION, run_date
        )
    else:
        snapshot_df = build_snapshot_from_history(
            valid_df, RECORD_KEY, RECORD_VERSION, run_date
        )

    if full_refresh:
        write_snapshot = partial(table.overwrite, snapshot_df)
    else:
        write_snapshot = partial(
            _overwrite_date_range, table, snapshot_df, run_date, run_date
        )
    _, violations_df = run_concurrently(
        lake.spark,
        write_snapshot,
        partial(_report_key_violations, loads, lake, run_date),
    )
    return violations_df


def backfill_snapshots(
    loads: DataFrame,
    lake: Lake,
    first_day: date,
    last_day: date,
    as_known_then: bool = False,
) -> None:
    """Overwrite a date range of ``record_snapshots`` in one pass over the history.

    With ``as_known_then``, snapshots are point-in-time: each excludes rows loaded after its date.
    """
    effective_date = col(SNAPSHOT_DATE)
    if as_known_then:
        effective_date = greatest(effective_date, to_date("loaded_at"))
    valid_df = loads.dropna(subset=list(RECORD_KEY))
    snapshots_df = build_snapshot_range(
        valid_df, RECORD_KEY, RECORD_VERSION, effective_date, first_day, last_day
    )
    _overwrite_date_range(_get_snapshot_table(lake), snapshots_df, first_day, last_day)


def rebuild_recent_snapshots(
    loads: DataFrame, lake: Lake, run_date: date, lookback_days: int = 3
) -> None:
    """Rebuild the lookback window ending on ``run_date`` to pick up late-arriving data."""
    backfill_snapshots(
        loads, lake, run_date - timedelta(days=lookback_days - 1), run_date
    )


def _get_snapshot_table(lake: Lake) -> Table:
    return lake.table("record_snapshots", partition_by=[SNAPSHOT_DATE])


def _overwrite_date_range(
    table: Table, rows: DataFrame, first_day: date, last_day: date
) -> None:
    batch_df = evolve_schema(table, rows, "append_new_columns")
    table.overwrite_partitions(
        batch_df, col(SNAPSHOT_DATE).between(first_day, last_day)
    )


def _report_key_violations(loads: DataFrame, lake: Lake, day: date) -> DataFrame:
    date_filter = col(SNAPSHOT_DATE) == day
    grouped_by_key = loads.filter(date_filter).groupBy(*RECORD_KEY, SNAPSHOT_DATE)
    key_counts_df = grouped_by_key.agg(count("*").alias("row_count"))
    has_null_key = any_of(col(key).isNull() for key in RECORD_KEY)
    report_table = lake.table(
        "load_key_problems", partition_by=[SNAPSHOT_DATE], rebalance=False
    )
    report_table.overwrite_partitions(
        key_counts_df.filter(has_null_key | (col("row_count") > 1)), date_filter
    )
    return report_table.read().filter(date_filter)


def snapshot_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job for 27 to 30 April 2025 and return the snapshots."""
    lake = Lake.scratch(spark, "snapshot_daily")
    loads = read_dataset(spark, data_dir, "daily_loads")
    for day in (27, 28, 29, 30):
        run_date = date(2025, 4, day)
        ingested_df = loads.filter(
            col("loaded_at") < start_of_day(run_date + timedelta(days=1))
        )
        run_daily_snapshot(ingested_df, lake, run_date)
    return lake.read("record_snapshots").select(*_RESULT_COLUMNS)


def snapshot_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot for 20 April 2025 from all loads up to that date."""
    lake = Lake.scratch(spark, "snapshot_refresh")
    loads = read_dataset(spark, data_dir, "daily_loads")
    run_daily_snapshot(loads, lake, date(2025, 4, 20), full_refresh=True)
    return lake.read("record_snapshots").select(
        "record_id", "status", "amount", SNAPSHOT_DATE
    )


def snapshot_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the daily snapshots for April 2025."""
    lake = Lake.scratch(spark, "snapshot_backfill")
    loads = read_dataset(spark, data_dir, "daily_loads")
    backfill_snapshots(loads, lake, date(2025, 4, 1), date(2025, 4, 30))
    return lake.read("record_snapshots").select(*_RESULT_COLUMNS)


def snapshot_late_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 26 to 30 April 2025, then rebuild the last three days with late-arriving data."""
    lake = Lake.scratch(spark, "snapshot_lookback")
    loads = read_dataset(spark, data_dir, "daily_loads")
    run_date = date(2025, 4, 30)
    backfill_snapshots(loads, lake, date(2025, 4, 26), run_date, as_known_then=True)
    rebuild_recent_snapshots(loads, lake, run_date)
    return lake.read("record_snapshots").select(*_RESULT_COLUMNS)
