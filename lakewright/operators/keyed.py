"""Skew-resistant per-key operators that stay parallel even when most rows share one key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lakewright.execution import materialize
from lakewright.functions.logic import all_of

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_THRESHOLD = 0.25


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies a row number limit before the shuffle, so each task shuffles at most
    ``limit`` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_n_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``version`` columns, treating nulls as oldest."""
    return first_per_key(rows, keys, [col(name).desc_nulls_last() for name in version])


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame aggregated to one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join
    itself. With plain equality the aggregated side would reuse its partitioning and prevent that;
    null-safe join keys force a new shuffle.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(per_key.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return join_per_key(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return join_per_key(rows, other.select(*keys).distinct(), keys, "left_anti")


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with non-hot keys and rows with hot keys, in that order.

    Only the hot keys are broadcast. Regardless of input size, there are fewer than
    ``1 / HOT_KEY_THRESHOLD`` of them per shuffle partition.
    """
    materialized = materialize(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_rows = max(1, HOT_KEY_THRESHOLD * materialized.count() / num_partitions)
    key_counts = materialized.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys = broadcast(
        materialize(key_counts.filter(col("_size") > max_rows).drop("_size"))
    )
    return join_per_key(materialized, hot_keys, keys, "anti"), join_per_key(
        materialized, hot_keys, keys, "semi"
    )


def range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into evenly sized range partitions.

    Adds the partition ID as ``_range`` and a monotonically increasing row ID as ``_place``.
    """
    partitioned = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Range boundaries are sampled, so materialize the result to keep them stable on reuse.
    return materialize(partitioned.drop("_origin"))


def row_number_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    prior_counts: DataFrame | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Number each key's rows in order, from 1 or after its ``output_col`` in ``prior_counts``.

    A window would sort all rows of a key in one task. This uses evenly sized range partitions
    instead, which can split a hot key and even a run of duplicates. A row's number is its position
    among the key's rows in its partition, offset by the key's row count in preceding partitions.
    With ``hot_keys=False`` and no ``prior_counts``, it uses a plain window (at most one shuffle).
    """
    if not hot_keys and prior_counts is None:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.select("*", row_number.cast("bigint").alias(output_col))
    partitioned = range_partition(rows, [*keys, *order_by])
    range_stats = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("_size"), F.max("_place").alias("_last_place")
    )
    if prior_counts is not None:
        # Prior counts have a null _range, so they sort before all of the key's ranges.
        range_stats = union_all(
            [range_stats, prior_counts.select(*keys, col(output_col).alias("_size"))]
        )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = range_stats.select(
        *keys, "_range", (running_count - col("_last_place")).alias("_shift")
    )
    joined = join_per_key(
        partitioned, offsets.dropna(subset=["_range"]), [*keys, "_range"]
    )
    return joined.select(
        *rows.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_offset_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset: int,
    output_col: str,
    hot_keys: bool = True,
) -> DataFrame:
    """Add the same key's row ``offset`` positions ahead as a struct, or null if there is none.

    Equivalent to ``lead`` or ``lag``, but self-joins on key and row number to avoid skew.
    With ``hot_keys=False``, it uses a plain window (at most one shuffle).
    """
    row_struct = struct(*rows.columns).alias(output_col)
    if not hot_keys:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.select("*", lead(row_struct, offset).over(window).alias(output_col))
    numbered = materialize(row_number_per_key(rows, keys, order_by, "_number"))
    offset_rows = numbered.select(
        *keys, (col("_number") - offset).alias("_number"), row_struct
    )
    return join_per_key(numbered, offset_rows, [*keys, "_number"], "left").drop(
        "_number"
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running sum of each amount, computed over range partitions to avoid skew."""
    partitioned = range_partition(rows.withColumns(amounts), [*keys, *order_by])
    range_keys = [*keys, "_range"]
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_range = (
        Window.partitionBy(*range_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in amounts
        )
    )
    joined = join_per_key(
        partitioned, totals.select(*range_keys, offsets.alias("_earlier")), range_keys
    )
    sums = {
        name: F.sum(name).over(within_range) + col("_earlier")[name] for name in amounts
    }
    return joined.withColumns(sums).drop("_range", "_place", "_earlier")
