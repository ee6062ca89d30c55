"""File layout optimization: file sizing, small file compaction and Z-order clustering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    pmod,
    rand,
    sequence,
    shiftleft,
    size,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from lakewright.execution import create_local_dataframe
from lakewright.functions.sizes import MB, target_file_count
from lakewright.sources.tables import FILE_NO, Partition, Table

TARGET_FILE_BYTES = 128 * MB
ESTIMATED_ROW_BYTES = 200

# Rows sampled per quantile rank to estimate a clustering column's quantile bounds.
_SAMPLE_PER_RANK = 20


def planned_files(
    row_count: int,
    row_bytes: int = ESTIMATED_ROW_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Estimate how many files of the target size a table will fill, with a minimum of one."""
    return max(1, row_count * row_bytes // target_bytes)


def row_position_hash() -> Column:
    """Hash a row's file path and index. Distinguishes duplicates and is stable across retries."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def partition_file_stats(table: Table, where: Column | None = None) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition."""
    df = table.read() if where is None else table.read().filter(where)
    files = df.select(*table.partition_by, "_metadata.file_name", "_metadata.file_size")
    return (
        files.distinct()
        .groupBy(*table.partition_by)
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(
    table: Table, where: Column | None = None, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files into files of the target size in the partitions matching ``where``.

    Merged data compresses better, so the output files can still be too small. Compaction repeats
    for as long as it reduces a partition's file count.
    """
    plan = _plan_compaction(table, where, target_bytes)
    while plan:
        _merge_files(table, plan)
        if max(plan.values()) == 1:
            break
        remaining = _plan_compaction(table, where, target_bytes)
        plan = {
            key: num_files
            for key, num_files in remaining.items()
            if num_files < plan.get(key, 0)
        }


def _merge_files(table: Table, plan: dict[Partition, int]) -> None:
    """Rewrite each partition in the plan with its target file count."""
    offsets = [0, *accumulate(plan.values())]
    file_ranges = create_local_dataframe(
        table.spark,
        [
            (list(key), offset, num_files)
            for (key, num_files), offset in zip(plan.items(), offsets)
        ],
        "_key array<string>, _first int, _files int",
    )
    file_no = col("_first") + pmod("_place", "_files")
    assigned_rows = (
        table.read_partitions(set(plan))
        .withColumn("_place", row_position_hash())
        .join(broadcast(file_ranges), table.partition_key() == col("_key"))
        .withColumn(FILE_NO, file_no.cast("int"))
        .drop("_place", *file_ranges.columns)
    )
    table.rewrite(assigned_rows, set(plan), files=offsets[-1])


def _plan_compaction(
    table: Table, where: Column | None, target_bytes: int
) -> dict[Partition, int]:
    target_files = target_file_count(col("bytes"), target_bytes)
    fragmented = partition_file_stats(table, where).filter(col("files") > target_files)
    rows = fragmented.select(table.partition_key(), target_files).collect()
    return {tuple(key): num_files for key, num_files in rows}


def z_order(
    df: DataFrame,
    columns: Sequence[str],
    num_files: int,
    tiebreaker: Column | None = None,
) -> DataFrame:
    """Z-order rows into evenly sized partitions that each cover a narrow range of every column.

    Values are mapped to quantile ranks to support skewed and string columns. The rank bits are
    interleaved into a Z-value, which is used for range partitioning. Rows with the same Z-value
    are distributed by ``tiebreaker``, which defaults to a hash of the row.
    """
    bits = min(num_files.bit_length() // len(columns) + 4, 12, 62 // len(columns))
    if tiebreaker is None:
        tiebreaker = xxhash64(*df.columns)
    ranked = df
    for index, bounds in enumerate(_quantile_bounds(df, columns, 2**bits)):
        ranked = _with_quantile_rank(
            ranked, columns[index], bounds, bits, f"_rank_{index}"
        )
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    z_value = sum(
        shiftleft(
            bit_get(rank_col, lit(bit)).cast("long"), bit * len(rank_cols) + index
        )
        for bit in range(bits)
        for index, rank_col in enumerate(reversed(rank_cols))
    )
    with_z_value = ranked.withColumns(
        {"_curve": z_value, "_tiebreak": tiebreaker}
    ).drop(*rank_cols)
    return (
        with_z_value.repartitionByRange(num_files, "_curve", "_tiebreak")
        .sortWithinPartitions("_curve")
        .drop("_curve", "_tiebreak")
    )


def _quantile_bounds(
    df: DataFrame, columns: Sequence[str], num_quantiles: int
) -> list[Column]:
    """Estimate an array of quantile lower bounds for each column from a fixed-size sample."""
    sample = (
        df.select(*columns)
        .orderBy(rand(seed=0))
        .limit(num_quantiles * _SAMPLE_PER_RANK)
    )
    values = sample.agg(
        *(sort_array(collect_list(name)).alias(name) for name in columns)
    )

    def get_bounds(name: str) -> Column:
        ranks = sequence(lit(0), lit(num_quantiles - 1))
        stride = size(name) / num_quantiles
        return transform(ranks, lambda rank: get(name, (rank * stride).cast("int")))

    json_df = values.select(
        *(to_json(get_bounds(name).cast("array<string>")) for name in columns)
    )
    return [
        from_json(lit(bounds_json), "array<string>").cast(
            f"array<{dict(df.dtypes)[name]}>"
        )
        for name, bounds_json in zip(columns, json_df.first())
    ]


def _with_quantile_rank(
    df: DataFrame, column: str, bounds: Column, bits: int, rank_col: str
) -> DataFrame:
    """Add a column's quantile rank by binary search over ``bounds``. Nulls get the lowest rank."""
    df = df.withColumn(rank_col, lit(0))
    for bit in reversed(range(bits)):
        probe = col(rank_col) + 2**bit
        meets_bound = col(column) >= get(bounds, probe)
        df = df.withColumn(rank_col, when(meets_bound, probe).otherwise(col(rank_col)))
    return df
