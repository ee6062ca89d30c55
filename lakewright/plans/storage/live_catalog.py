"""Table discovery and storage audits for the Spark session's catalogs."""

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from lakewright.execution import (
    SPARK_ERRORS,
    first_line,
    create_local_dataframe,
    run_concurrently,
)
from lakewright.operators.inventory import largest_tables
from lakewright.sources.files import list_files
from lakewright.sources.tables import sql_name

NAME_COLUMNS = ("catalog_name", "schema_name", "table_name")
_NAME_SCHEMA = " string, ".join(NAME_COLUMNS) + " string"
_TABLE_STATS_SCHEMA = f"""table_id bigint, {_NAME_SCHEMA}, table_format string, partition_count bigint,
    size_bytes bigint, num_files bigint, modified_micros bigint"""


class CatalogAudit(NamedTuple):
    """The largest tables, plus any unreadable catalogs, schemas and tables with their errors."""

    largest: DataFrame
    unreadable: DataFrame


def audit_catalogs(
    spark: SparkSession, schemas: Collection[str] | None = None, count: int = 100
) -> CatalogAudit:
    """Discover tables, optionally restricted to ``schemas``, and rank them by total file size.

    Views and the information schema are skipped. No files are opened and no tables are modified.
    """
    failures = []

    def try_get_stats(name: tuple[str, ...]) -> tuple | None:
        try:
            return _get_table_stats(spark, name)
        except SPARK_ERRORS as exc:
            failures.append((*name, first_line(exc)))
            return None

    names = sorted(
        _discover_tables(spark, schemas, failures), key=lambda name: name[::-1]
    )
    stats = filter(
        None, run_concurrently(spark, *(partial(try_get_stats, name) for name in names))
    )
    stats_df = create_local_dataframe(
        spark,
        [(table_id, *row) for table_id, row in enumerate(stats)],
        _TABLE_STATS_SCHEMA,
    )
    extra_columns = {
        "last_modified": timestamp_micros("modified_micros"),
        "readable": lit(True),
    }
    largest = largest_tables(stats_df.withColumns(extra_columns), count)
    ranked = largest.join(
        stats_df.select(*NAME_COLUMNS, "partition_count"), list(NAME_COLUMNS)
    ).select(
        *NAME_COLUMNS,
        "table_format",
        "partition_count",
        "size_bytes",
        "size_readable",
        "num_files",
        "last_modified",
        "size_rank",
    )
    return CatalogAudit(
        ranked,
        create_local_dataframe(spark, failures, f"{_NAME_SCHEMA}, reason string"),
    )


def _format_qualified_name(name_parts: tuple[str, ...]) -> str:
    return ".".join(map(sql_name, name_parts))


def _discover_tables(
    spark: SparkSession, schemas: Collection[str] | None, failures: list[tuple]
) -> Iterator[tuple[str, ...]]:
    def list_names(object_type: str, column: str, *parent: str) -> list[str]:
        try:
            rows = spark.sql(
                f"SHOW {object_type} IN {_format_qualified_name(parent)}"
            ).collect()
        except SPARK_ERRORS as exc:
            failures.append((*(*parent, None, None)[:3], first_line(exc)))
            return []
        return [row[column] for row in rows if not getattr(row, "isTemporary", False)]

    schema_filter = None if schemas is None else {schema.lower() for schema in schemas}
    # listCatalogs() omits catalogs that have not been used yet, so also check the session config.
    config_keys = (key.rpartition(".") for key in spark.conf.getAll)
    configured_catalogs = {
        name for prefix, _, name in config_keys if prefix == "spark.sql.catalog"
    }
    for catalog in sorted(
        configured_catalogs | {entry.name for entry in spark.catalog.listCatalogs()}
    ):
        for namespace in list_names("NAMESPACES", "namespace", catalog):
            schema = namespace.strip("`")
            is_included = schema_filter is None or schema.lower() in schema_filter
            if is_included and schema.lower() != "information_schema":
                tables = list_names("TABLES", "tableName", catalog, schema)
                yield from ((catalog, schema, table) for table in tables)


def _get_table_stats(spark: SparkSession, name_parts: tuple[str, ...]) -> tuple | None:
    """Return a table's name, format and data file statistics, or None for a view."""
    rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_format_qualified_name(name_parts)}"
    ).collect()
    details = {row.col_name: row.data_type for row in rows}
    if details.get("Type", "").lower() == "view":
        return None
    folder = regexp_replace("file_path", "[^/]*$", "")
    partition_count = (
        count_distinct(folder) if "# Partition Information" in details else lit(0)
    )
    file_stats = list_files(spark, details.get("Location", "")).agg(
        partition_count,
        zeroifnull(F.sum("size_bytes")),
        F.count("*"),
        unix_micros(F.max("modified_at")),
    )
    return *name_parts, details.get("Provider", "unknown").lower(), *file_stats.first()
