"""Incremental load strategies that read and rewrite as little of the target table as possible."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lakewright.execution import cached
from lakewright.functions.logic import all_of, holds
from lakewright.lake import Lake
from lakewright.operators.keyed import latest_per_key, union_all, semi_join, anti_join
from lakewright.sources.tables import Table, align_columns

# Policies for handling schema drift between a batch and the target.
SCHEMA_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")

LOAD_NO = "load_no"
KEY_BUCKET = "key_bucket"

# Minimum bucket count, so that small tables have room to grow.
MIN_BUCKETS = 64
_BUCKETS_PROPERTY = "lakewright.buckets"


class SchemaChangeError(ValueError):
    """Raised when a batch's columns differ from the target's under the 'fail' policy."""


class DeletionResult(NamedTuple):
    """Counts of the rows kept and removed by a delete."""

    kept: int
    removed: int


def open_bucketed_table(
    lake: Lake, name: str, buckets: int | Callable[[], int], **options
) -> Table:
    """Open a table that is hash-partitioned by key, so updates rewrite only the affected buckets.

    The bucket count is stored as a table property, and writes with a different count are rejected.
    A callable ``buckets`` (see :func:`bucket_count_estimator`) is invoked only for a new table.
    """
    if callable(buckets):
        table = Table(lake.spark, lake.qualified(name))
        buckets = (
            table.properties().get(_BUCKETS_PROPERTY) if table.exists() else buckets()
        )
    fixed_properties = {
        **options.pop("fixed", {}),
        _BUCKETS_PROPERTY: str(buckets or MIN_BUCKETS),
    }
    return lake.table(
        name, partition_by=[KEY_BUCKET], fixed=fixed_properties, **options
    )


def bucket_count_estimator(
    initial_load: DataFrame, rows_per_bucket: int
) -> Callable[[], int]:
    """Return a function that estimates a new table's bucket count from its initial load size."""
    return lambda: max(MIN_BUCKETS, math.ceil(initial_load.count() / rows_per_bucket))


def with_key_bucket(
    df: DataFrame, keys: Sequence[Column | str], target: Table
) -> DataFrame:
    """Add the partition column for :func:`open_bucketed_table`. A key's bucket never changes."""
    buckets = int(target.fixed[_BUCKETS_PROPERTY])
    return df.withColumn(KEY_BUCKET, pmod(xxhash64(*keys), lit(buckets)).cast("int"))


def filter_after_high_water_mark(
    source: DataFrame,
    target: Table,
    column: str,
    inclusive: bool = False,
    predicates: Sequence[Column] = (),
) -> DataFrame:
    """Return source rows past the target's high-water mark, or all rows if the target is empty.

    The mark is inlined as a literal to allow predicate pushdown to the source. For a partition
    column it comes from the catalog without reading any data. For other columns, ``predicates``
    can restrict the target scan to rows known to contain the maximum.
    """
    if not target.exists():
        return source
    target_df = (
        target.partition_rows() if column in target.partition_by else target.read()
    )
    target_df = target_df.filter(all_of(predicates))
    row_count, max_value = target_df.agg(
        count("*"), F.max(column).cast("string")
    ).first()
    if not row_count:
        return source
    max_value = lit(max_value).cast(target_df.schema[column].dataType)
    return source.filter(
        col(column) >= max_value if inclusive else col(column) > max_value
    )


def next_load_no(target: Table) -> int:
    """Return the next load number for a table partitioned by ``LOAD_NO``."""
    load_numbers = (
        [int(number) for (number,) in target.partitions()] if target.exists() else []
    )
    return max(load_numbers, default=0) + 1


def append_load(target: Table, batch: DataFrame) -> None:
    """Append a batch as the next partition of a table partitioned by ``LOAD_NO``.

    The partition is committed atomically, so an interrupted load cannot leave partial data that
    advances the high-water mark past rows that were never written.
    """
    target.overwrite_partitions(batch.withColumn(LOAD_NO, lit(next_load_no(target))))


def evolve_schema(target: Table, batch: DataFrame, policy: str = "ignore") -> DataFrame:
    """Apply a schema evolution policy and return the batch aligned to the target's columns.

    'ignore' keeps the target's columns, 'fail' raises if the columns differ, 'append_new_columns'
    adds the batch's new columns, and 'sync_all_columns' also drops those missing from the batch.
    """
    if policy not in SCHEMA_POLICIES:
        raise ValueError(
            f"Unknown policy {policy!r}; choose one of {', '.join(SCHEMA_POLICIES)}."
        )
    if not target.exists():
        return batch
    target_df = target.read()
    added = _get_missing_fields(target_df, batch)
    removed = _get_missing_fields(batch, target_df)
    if policy == "fail" and (added or removed):
        raise SchemaChangeError(
            f"The batch differs from {target.name}: new columns {added.names}, "
            f"missing columns {removed.names}."
        )
    if policy == "sync_all_columns" and removed:
        align_columns(batch, target.partition_by)
        target.rewrite(target_df.drop(*removed.names))
    if policy in ("append_new_columns", "sync_all_columns") and added:
        target.add_columns(added)
    padded = batch.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in removed}
    )
    return align_columns(padded, target.read().columns)


def _get_missing_fields(df: DataFrame, reference: DataFrame) -> StructType:
    existing = {name.lower() for name in df.columns}
    return StructType(
        [field for field in reference.schema if field.name.lower() not in existing]
    )


def merge(
    target: Table,
    batch: DataFrame,
    keys: Sequence[str],
    predicates: Sequence[Column] = (),
    replaced: DataFrame | None = None,
) -> None:
    """Upsert a batch, replacing the target rows that have a matching key.

    Only target rows that satisfy all ``predicates`` can match, which allows partition pruning.
    Pass ``replaced`` as the full set of keys to delete when it goes beyond the batch's own keys.
    Only partitions with deleted or inserted rows are rewritten.
    """
    if not target.exists():
        target.overwrite_partitions(batch)
        return
    target_df = target.read()
    can_match = all_of(predicates)
    with cached(align_columns(batch, target_df.columns)) as batch:
        replaced = batch if replaced is None else replaced
        matched = semi_join(target_df.filter(can_match), replaced, keys)
        affected_partitions = target.partitions_of(matched.unionByName(batch))
        existing = target.read_partitions(affected_partitions)
        unmatched = anti_join(existing.filter(can_match), replaced, keys)
        target.rewrite(
            union_all([existing.filter(~holds(can_match)), unmatched, batch]),
            affected_partitions,
        )


def upsert_latest(
    target: Table, batch: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> None:
    """Upsert a batch, keeping the latest version of each key across the target and the batch.

    Batches can safely be replayed or arrive out of order. The table's partition columns must
    depend only on the key.
    """
    if not target.exists():
        target.overwrite_partitions(latest_per_key(batch, keys, version))
        return
    with cached(batch):
        affected_partitions = target.partitions_of(batch)
        all_versions = target.read_partitions(affected_partitions).unionByName(batch)
        target.rewrite(latest_per_key(all_versions, keys, version), affected_partitions)


def replace_where(
    target: Table, batch: DataFrame, predicates: Sequence[Column]
) -> None:
    """Replace the target rows that satisfy all predicates with a batch, aligning columns by name.

    Rows for which a predicate is false or null are retained. An empty batch still deletes the
    matching rows. Raises if the batch is missing a target column or has rows outside the predicates.
    """
    target.create(batch.schema)
    target_df = target.read()
    condition = all_of(predicates)
    with cached(align_columns(batch, target_df.columns)) as batch:
        if not batch.filter(~holds(condition)).isEmpty():
            raise ValueError(
                f"The batch has rows outside the predicates for {target.name}."
            )
        affected_partitions = target.partitions_of(
            target_df.filter(condition).unionByName(batch)
        )
        retained = target.read_partitions(affected_partitions).filter(~holds(condition))
        target.rewrite(retained.unionByName(batch), affected_partitions)


def delete_flagged(
    target: Table, flag_rows: Callable[[DataFrame], DataFrame]
) -> DeletionResult:
    """Delete the rows for which ``flag_rows`` sets the ``doomed`` column to true.

    Partitions with no flagged rows are unchanged. Fully flagged ones are dropped without a rewrite.
    """
    should_delete = holds(col("doomed"))
    counts = (
        flag_rows(target.read())
        .groupBy(*target.partition_by)
        .agg(
            count_if(~should_delete).alias("kept"),
            count_if(should_delete).alias("removed"),
        )
        .select(target.partition_key().alias("key"), "kept", "removed")
        .collect()
    )
    affected_partitions = {tuple(row.key) for row in counts if row.removed}
    to_drop = {tuple(row.key) for row in counts if row.key and not row.kept}
    target.drop_partitions(to_drop)
    to_rewrite = affected_partitions - to_drop
    target.rewrite(
        flag_rows(target.read_partitions(to_rewrite))
        .filter(~should_delete)
        .drop("doomed"),
        to_rewrite,
    )
    return DeletionResult(
        sum(row.kept for row in counts), sum(row.removed for row in counts)
    )


def delete_where(target: Table, condition: Column) -> DeletionResult:
    """Delete the rows that satisfy a condition. Rows for which it is null are retained."""
    return delete_flagged(target, lambda df: df.withColumn("doomed", condition))
