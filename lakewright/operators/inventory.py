"""Read-only storage reports built from a bucket listing and the table catalog.

A listing has one row per file. A file is live from the time a table commits it until the table
removes it.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    datediff,
    explode,
    left,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_date,
    transform,
    when,
)

from lakewright.functions.logic import holds
from lakewright.functions.sizes import MB, target_file_count, readable_size
from lakewright.operators.keyed import first_per_key, join_per_key, with_running_sums
from lakewright.operators.layout import TARGET_FILE_BYTES

SMALL_FILE_BYTES = 100 * MB
VACUUM_RETENTION_HOURS = 168


class LifecycleRule(NamedTuple):
    """Expiration and cold storage transition settings for the files under a path prefix."""

    rule_id: str
    prefix: str
    expire_after_days: int | None = None
    archive_after_days: int | None = None
    archive_class: str = "GLACIER"


def full_name() -> Column:
    """Return a catalog entry's fully qualified name, ``catalog.schema.table``."""
    return concat_ws(".", "catalog_name", "schema_name", "table_name").alias(
        "full_name"
    )


def _is_live() -> Column:
    return col("committed_at").isNotNull() & col("removed_at").isNull()


def _parent_path() -> Column:
    """Return a file's parent path, including the trailing slash."""
    file_name = substring_index("file_path", "/", -1)
    return left("file_path", length("file_path") - length(file_name)).alias("parent")


def _explode_ancestor_paths() -> Column:
    """Explode ``parent`` into itself and its ancestors, so prefix matches become equi-joins."""
    depth = size(split("parent", "/")) - 1
    levels = when(depth > 0, sequence(lit(1), depth))
    paths = transform(
        levels,
        lambda level: call_function("substring_index", "parent", lit("/"), level),
    )
    return explode(paths).alias("table_path")


def select_auditable_tables(catalog: DataFrame) -> DataFrame:
    """Exclude views and the information schema, and flag tables with a path as ``readable``."""
    is_excluded = (lower("entity_type") == "view") | (
        lower("schema_name") == "information_schema"
    )
    return catalog.filter(~holds(is_excluded)).withColumns(
        {
            "table_format": coalesce("table_format", lit("unknown")),
            "readable": col("table_path").isNotNull(),
        }
    )


def table_inventory(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Report the size, count and last modification time of each auditable table's live files.

    Metrics are null for unreadable tables. Files are pre-aggregated by folder so that a large
    table does not become a hot join key.
    """
    is_live = _is_live()
    folder_stats = files.groupBy(_parent_path()).agg(
        F.sum(when(is_live, col("size_bytes"))).alias("size_bytes"),
        count_if(is_live).alias("num_files"),
        F.sum(when(~is_live, col("size_bytes"))).alias("dead_bytes"),
        F.max(when(is_live, col("modified_at"))).alias("last_modified"),
    )
    sum_cols = ("size_bytes", "num_files", "dead_bytes")
    prefix_stats = (
        folder_stats.select("*", _explode_ancestor_paths())
        .groupBy("table_path")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("last_modified").alias("last_modified"),
        )
    )
    table_stats = join_per_key(
        select_auditable_tables(catalog), prefix_stats, ["table_path"], "left"
    )
    return table_stats.withColumns(
        {name: when(col("readable"), coalesce(name, lit(0))) for name in sum_cols}
    )


def largest_tables(inventory: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` largest readable tables, ranked from 1, with human-readable sizes."""
    detail_cols = [
        "catalog_name",
        "schema_name",
        "table_name",
        "table_format",
        "last_modified",
    ]
    sort_cols = [(-col("size_bytes")).alias("smallness"), col("table_id")]
    tables = inventory.filter("readable").select(
        *sort_cols, *detail_cols, "size_bytes", "num_files"
    )
    top_tables = tables.orderBy("smallness", "table_id").limit(count)
    ranked = top_tables.agg(sort_array(collect_list(struct("*"))).alias("tables"))
    return ranked.select(posexplode("tables")).select(
        (col("pos") + 1).alias("size_rank"),
        *(f"col.{name}" for name in detail_cols),
        "col.size_bytes",
        readable_size(col("col.size_bytes")).alias("size_readable"),
        "col.num_files",
    )


def find_small_file_folders(
    files: DataFrame,
    threshold_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Find folders with multiple small live files and estimate how many files those compact to."""
    is_small = col("size_bytes") < threshold_bytes
    return (
        files.filter(_is_live())
        .select("size_bytes", _parent_path())
        .groupBy(left("parent", length("parent") - 1).alias("folder"))
        .agg(
            F.count("*").alias("file_count"),
            count_if(is_small).alias("small_files"),
            F.sum(when(is_small, col("size_bytes"))).alias("small_bytes"),
        )
        .filter(col("small_files") > 1)
        .withColumn("target_files", target_file_count(col("small_bytes"), target_bytes))
    )


def lifecycle_actions(
    files: DataFrame, rules: Sequence[LifecycleRule], as_of: date
) -> DataFrame:
    """Assign each file an action ('expire', 'archive' or 'keep') from the first matching rule."""
    age = datediff(lit(as_of), to_date("modified_at"))
    rule_id = lit(None).cast("string")
    action = lit("keep")
    for rule in reversed(rules):
        is_archived = col("storage_class").eqNullSafe(rule.archive_class)
        rule_action = (
            when(age >= lit(rule.expire_after_days), "expire")
            .when((age >= lit(rule.archive_after_days)) & ~is_archived, "archive")
            .otherwise("keep")
        )
        matches_prefix = col("file_path").startswith(rule.prefix)
        rule_id = when(matches_prefix, rule.rule_id).otherwise(rule_id)
        action = when(matches_prefix, rule_action).otherwise(action)
    return files.withColumns({"age_days": age, "rule_id": rule_id, "action": action})


def find_vacuum_candidates(
    files: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    retention_hours: int = VACUUM_RETENTION_HOURS,
) -> DataFrame:
    """Find files under a table path that have been unreferenced beyond the retention period.

    If table paths are nested, a file belongs to the innermost table.
    """
    is_removed = col("removed_at").isNotNull()
    stale = files.filter(~_is_live()).select(
        "file_path",
        "size_bytes",
        when(is_removed, "removed").otherwise("never_committed").alias("reason"),
        coalesce("removed_at", "modified_at").alias("unreferenced_since"),
        _parent_path(),
    )
    stale = stale.filter(
        col("unreferenced_since") < as_of - timedelta(hours=retention_hours)
    )
    return _with_table_id(stale, catalog).select(
        "file_path", "table_id", "size_bytes", "reason", "unreferenced_since"
    )


def restore_points(
    files: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    retention_hours: int = VACUUM_RETENTION_HOURS,
) -> DataFrame:
    """List each table version with its file count, size and whether it is restorable after vacuum.

    A new version starts at each timestamp at which the table added or removed a file.
    """
    added_at = col("committed_at")
    removed_at = col("removed_at")
    expired_flag = (
        holds(removed_at < as_of - timedelta(hours=retention_hours))
        .cast("int")
        .alias("lost")
    )
    committed = files.filter(added_at.isNotNull() & ~holds(removed_at <= added_at))
    table_files = _with_table_id(
        committed.select(
            _parent_path(), "size_bytes", added_at, removed_at, expired_flag
        ),
        catalog,
    )
    file_events = table_files.select(
        "*", posexplode(array(added_at, removed_at)).alias("leaves", "version_at")
    )
    sign = 1 - 2 * col("leaves")
    versions = (
        file_events.dropna(subset=["version_at"])
        .groupBy("table_id", "version_at")
        .agg(
            count_if(sign > 0).alias("files_added"),
            count_if(sign < 0).alias("files_removed"),
            F.sum(sign * col("size_bytes")).alias("more_bytes"),
            F.sum(sign * col("lost")).alias("more_lost"),
        )
    )
    deltas = {
        "versions": lit(1),
        "num_files": col("files_added") - col("files_removed"),
        "size_bytes": col("more_bytes"),
        "lost_files": col("more_lost"),
    }
    return with_running_sums(versions, ["table_id"], ["version_at"], deltas).select(
        "table_id",
        (col("versions") - 1).alias("version_no"),
        "version_at",
        "files_added",
        "files_removed",
        "num_files",
        "size_bytes",
        "lost_files",
        (col("lost_files") == 0).alias("restorable"),
    )


def _with_table_id(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``table_id`` by longest prefix match on ``parent``, dropping files outside any table."""
    tables = catalog.groupBy("table_path").agg(F.min("table_id").alias("table_id"))
    ancestors = (
        files.select("parent").distinct().select("parent", _explode_ancestor_paths())
    )
    table_by_folder = first_per_key(
        join_per_key(ancestors, tables, ["table_path"]),
        ["parent"],
        [length("table_path").desc()],
    )
    return join_per_key(files, table_by_folder, ["parent"])
