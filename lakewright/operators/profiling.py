"""Data profiling for choosing partition keys and watermark delays."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from lakewright.execution import create_local_dataframe
from lakewright.operators.keyed import range_partition, top_n_per_key
from lakewright.sources.topics import POSITION_COLUMNS


def get_top_key_values(
    df: DataFrame, keys: Mapping[str, Column], count: int = 5
) -> DataFrame:
    """Return each key's most frequent values with their row share, its cardinality and null count."""
    key_strings = df.select(
        *(value.cast("string").alias(name) for name, value in keys.items())
    )
    frequencies = (
        key_strings.unpivot([], list(keys), "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("value_rows"))
    )
    is_null = col("key_value").isNull()
    totals = frequencies.groupBy("key_name").agg(
        F.sum("value_rows").alias("all_rows"),
        F.count("key_value").alias("distinct_values"),
        F.sum(when(is_null, col("value_rows")).otherwise(0)).alias("null_rows"),
    )
    # Nulls are ranked last rather than filtered first, so both branches share one scan.
    order_by = [is_null, desc("value_rows"), "key_value"]
    top_values = top_n_per_key(
        frequencies, ["key_name"], order_by, count, "value_rank"
    ).filter(~is_null)
    return top_values.join(totals, "key_name").select(
        "key_name",
        "value_rank",
        "key_value",
        "value_rows",
        (col("value_rows") / col("all_rows")).alias("row_share"),
        "distinct_values",
        "null_rows",
    )


def estimate_cardinality(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], precision_bits: int = 14
) -> DataFrame:
    """Return the non-null count and a HyperLogLog distinct count estimate per group and key.

    The default precision has a standard error of 0.8% and uses 16 KB per sketch.
    """

    def profile_key(key: str) -> Column:
        key_hash = when(col(key).isNotNull(), xxhash64(key))
        estimate = hll_sketch_estimate(hll_sketch_agg(key_hash, precision_bits))
        return struct(
            lit(key).alias("key_name"),
            F.count(key).alias("filled_rows"),
            estimate.alias("distinct_estimate"),
        )

    profiles = df.groupBy(*by).agg(array(*map(profile_key, keys)).alias("profiles"))
    return profiles.select(*by, inline("profiles"))


def add_stream_time(df: DataFrame, event_time: str, arrival_time: str) -> DataFrame:
    """Add ``stream_time``, the running maximum of event time in arrival order.

    Rows with a null event time are dropped. The rest are range-partitioned once, and each partition
    is seeded with the maximum of the preceding ones. Ties in arrival time are ordered by event
    time, so tied rows never advance each other's stream time.
    """
    order_by = [arrival_time, event_time]
    partitioned = range_partition(df.dropna(subset=[event_time]), order_by)
    max_by_range = dict(
        sorted(
            partitioned.groupBy("_range").agg(F.max(unix_micros(event_time))).collect()
        )
    )
    prior_maxima = zip(list(max_by_range)[1:], accumulate(max_by_range.values(), max))
    prior_max_df = broadcast(
        create_local_dataframe(
            df.sparkSession, prior_maxima, "_range int, _carried bigint"
        )
    )
    window = Window.partitionBy("_range").orderBy("_place")
    running_max = greatest(timestamp_micros("_carried"), F.max(event_time).over(window))
    return partitioned.join(prior_max_df, "_range", "left").select(
        *df.columns, running_max.alias("stream_time")
    )


def profile_partition_load(records: DataFrame) -> DataFrame:
    """Return the record, byte and key counts and the hottest key's share per topic partition.

    A ``load_ratio`` of 2 means twice as many records as the topic's average partition.
    """
    sizes = records.select(
        *POSITION_COLUMNS, "record_key", octet_length("record_value").alias("size")
    )
    key_stats = (
        sizes.distinct()
        .groupBy("topic", "partition_no", "record_key")
        .agg(F.count("*").alias("records"), F.sum("size").alias("size"))
    )
    keyed_record_count = when(col("record_key").isNotNull(), col("records")).otherwise(
        0
    )
    partition_stats = key_stats.groupBy("topic", "partition_no").agg(
        F.sum("records").alias("record_count"),
        coalesce(F.sum("size"), lit(0)).alias("value_bytes"),
        F.count("record_key").alias("key_count"),
        (F.max(keyed_record_count) / F.sum("records")).alias("hottest_key_share"),
    )
    avg_record_count = avg("record_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn(
        "load_ratio", col("record_count") / avg_record_count
    )
