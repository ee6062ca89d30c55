"""Enriching and filtering facts with lookup tables and a date dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    last_day,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from lakewright.operators.keyed import first_per_key, join_per_key


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table to a batch or streaming DataFrame.

    To avoid fan-out, the lookup is deduplicated by key, keeping the first row in ascending order
    of its other columns. Spark broadcasts the lookup if it is below the session's broadcast
    threshold and shuffles it otherwise.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    deduplicated = first_per_key(lookup.dropna(subset=list(keys)), keys, value_cols)
    return join_per_key(df, deduplicated, keys, "left")


def date_dimension(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date dimension with one row per ``calendar_date`` in the inclusive range."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = date_add(lit(start_date), col("id").cast("int"))
    return days.select(
        day.alias("calendar_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        (weekday(day) + 1).alias("iso_weekday"),
        (day == last_day(day)).alias("is_month_end"),
    )


def join_date_dimension(
    facts: DataFrame,
    date_column: str,
    start_date: date,
    end_date: date,
    condition: Column,
) -> DataFrame:
    """Join facts to the date dimension, keeping dates in the range that satisfy ``condition``.

    The range filter is also applied directly to the facts to enable file skipping. The date
    dimension has at most a few million rows, so it is broadcast.
    """
    date_dim = date_dimension(facts.sparkSession, start_date, end_date).filter(
        condition
    )
    date_dim = date_dim.withColumnRenamed("calendar_date", date_column)
    facts_in_range = facts.filter(col(date_column).between(start_date, end_date))
    return facts_in_range.join(broadcast(date_dim), date_column)
