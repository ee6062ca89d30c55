"""Build daily snapshots of every record's state from change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)

from lakewright.operators.keyed import latest_per_key, union_all, anti_join

SNAPSHOT_DATE = "event_date"


def build_snapshot_from_history(
    history: DataFrame, keys: Sequence[str], version: Sequence[str], snapshot_date: date
) -> DataFrame:
    """Build a snapshot from each record's latest version loaded on or before ``snapshot_date``."""
    latest = latest_per_key(
        history.filter(col(SNAPSHOT_DATE) <= snapshot_date), keys, version
    )
    return latest.withColumn(SNAPSHOT_DATE, lit(snapshot_date))


def build_snapshot_from_previous(
    changes: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Build a snapshot by upserting one day's changes into the previous snapshot.

    Columns are matched by name, so a column that is new in ``changes`` is null in unchanged rows.
    """
    changed = latest_per_key(changes, keys, version)
    unchanged = anti_join(previous, changes, keys)
    return union_all([changed, unchanged]).withColumn(SNAPSHOT_DATE, lit(snapshot_date))


def build_snapshot_range(
    history: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    available_from: Column,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build daily snapshots for an inclusive date range in a single pass over the history.

    A row is visible from its ``available_from`` date, and each snapshot holds the highest version
    visible by then. History is first deduplicated to one row per key and day, so each window
    partition is bounded by the length of the range, however often the record changed.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range ends on {end_date}, before its first day {start_date}."
        )
    value_columns = [name for name in history.columns if name not in (*keys, *version)]
    visible_rows = history.filter(available_from <= end_date)
    visible_rows = visible_rows.withColumn(
        "_from", greatest(available_from, lit(start_date))
    )
    window = Window.partitionBy(*keys).orderBy("_from")
    intervals = latest_per_key(visible_rows, [*keys, "_from"], version).select(
        *keys,
        "_from",
        coalesce(date_sub(lead("_from").over(window), 1), lit(end_date)).alias("_to"),
        F.max(struct(*version, *value_columns)).over(window).alias("_state"),
    )
    snapshots = intervals.select(
        *keys, "_state.*", explode(sequence("_from", "_to")).alias("_day")
    )
    return snapshots.withColumn(SNAPSHOT_DATE, col("_day")).drop("_day")
