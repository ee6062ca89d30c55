"""Apply and audit the schema changes recorded in migration metadata."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    transform,
    when,
)

from lakewright.functions.casts import parse_as
from lakewright.functions.text import null_if_empty
from lakewright.sources.tables import Table, sql_name


@dataclass(frozen=True)
class ColumnChanges:
    """Schema changes for a table migration. Columns that are not listed are left unchanged.

    ``renamed`` maps old names to new names, ``retyped`` old names to new types, and ``added`` new
    names to their types.
    """

    migrated_from: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    retyped: Mapping[str, str] = field(default_factory=dict)
    added: Mapping[str, str] = field(default_factory=dict)
    deleted: Sequence[str] = ()


def migrate_columns(df: DataFrame, changes: ColumnChanges) -> DataFrame:
    """Apply the schema changes. Values that cannot be cast become null; no rows are dropped."""
    dtypes = dict(df.dtypes)
    if unknown_columns := sorted(
        {*changes.renamed, *changes.retyped, *changes.deleted} - set(dtypes)
    ):
        raise ValueError(
            f"{changes.migrated_from} has no columns: {', '.join(unknown_columns)}"
        )

    def migrate_column(name: str) -> Column:
        value = col(sql_name(name))
        if new_type := changes.retyped.get(name):
            is_string = dtypes[name] == "string"
            value = parse_as(value, new_type) if is_string else value.try_cast(new_type)
        return value.alias(changes.renamed.get(name, name))

    return df.select(
        *(migrate_column(name) for name in df.columns if name not in changes.deleted),
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in changes.added.items()
        ),
    )


def write_migrated(df: DataFrame, changes: ColumnChanges, target: Table) -> None:
    """Overwrite the target with the migrated data and record column lineage in its properties."""
    target.overwrite(migrate_columns(df, changes))
    lineage = {
        "migrated_from": changes.migrated_from,
        "added_columns": json.dumps(list(changes.added)),
        "deleted_columns": json.dumps(list(changes.deleted)),
    }
    for old_name, old_type in df.dtypes:
        if old_name not in changes.deleted:
            new_name = changes.renamed.get(old_name, old_name)
            lineage[f"column.{new_name}.previous_column_name"] = old_name
            lineage[f"column.{new_name}.previous_column_type"] = old_type
    target.set_properties(lineage)


def build_column_change_report(catalog: DataFrame) -> DataFrame:
    """Classify the change to each column of each migrated table, based on its metadata.

    Names and types are compared case-insensitively. A column listed as deleted but still declared
    is flagged, since the metadata is inconsistent.
    """

    def normalize(text: Column) -> Column:
        return null_if_empty(lower(text))

    def normalize_names(values: Column | str) -> Column:
        return coalesce(array_compact(transform(values, normalize)), array())

    migrated_tables = catalog.filter(col("migrated_from").isNotNull()).withColumns(
        {
            "declared": normalize_names("column_meta.column_name"),
            "added": normalize_names("added_columns"),
            "deleted": normalize_names("deleted_columns"),
        }
    )
    all_names = array_distinct(concat("declared", "added", "deleted"))
    name = col("column_name")
    matching_entries = F.filter(
        "column_meta", lambda entry: lower(entry.column_name) == name
    )
    columns_df = migrated_tables.withColumn("column_name", explode(all_names))
    columns_df = columns_df.withColumn("entry", get(matching_entries, 0))

    entry = col("entry")
    is_renamed = normalize(entry.previous_column_name) != name
    is_retyped = normalize(entry.previous_column_type) != normalize(entry.data_type)
    is_deleted = array_contains("deleted", name)
    change_kind = (
        when(is_deleted & array_contains("declared", name), "deleted_but_declared")
        .when(is_deleted, "deleted")
        .when(array_contains("added", name), "added")
        .when(is_renamed & is_retyped, "renamed_and_retyped")
        .when(is_renamed, "renamed")
        .when(is_retyped, "retyped")
        .otherwise("unchanged")
    )
    return columns_df.select(
        "table_id", name, "migrated_from", change_kind.alias("change_kind")
    )
