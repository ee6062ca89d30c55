"""Privacy jobs: PII column tagging, GDPR erasure and free-text redaction."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, when

from lakewright.execution import (
    create_local_dataframe,
    run_concurrently,
    ensure_parallelism,
)
from lakewright.lake import Lake
from lakewright.operators import privacy
from lakewright.operators.incremental import DeletionResult, merge
from lakewright.operators.inventory import full_name
from lakewright.plans.governance import catalog as governed
from lakewright.plans.governance.catalog import GovernedTable
from lakewright.sources.datasets import read_dataset
from lakewright.sources.tables import Table


def sync_privacy_tags(catalog: DataFrame, lake: Lake) -> None:
    """Replace each catalog table's tags in ``privacy_policy``, removing stale tags."""
    tags = privacy.privacy_tags(catalog)
    merge(lake.table("privacy_policy"), tags, ["table_id"], replaced=catalog)


def register_subjects(users: DataFrame, lake: Lake) -> DataFrame:
    """Upsert users who requested erasure into ``erasure_subjects`` and return the full table.

    Erasure deletes the original requests, so reruns depend on this table.
    """
    requests = users.filter(col("erasure_requested_at").isNotNull())
    subjects = lake.table("erasure_subjects")
    merge(subjects, requests.select("user_id").distinct(), ["user_id"])
    return subjects.read()


def identifier_columns(
    catalog: DataFrame, tables: Sequence[GovernedTable]
) -> dict[GovernedTable, list[str]]:
    """Return the columns tagged as user identifiers for each opted-in table."""
    entries = governed.get_catalog_entries(catalog, tables).withColumn(
        "table_id", full_name()
    )
    identifier = when(col("tag_value") == privacy.USER_IDENTIFIER, col("column_name"))
    tagged_columns = (
        privacy.privacy_tags(entries).groupBy("table_id").agg(collect_list(identifier))
    )
    columns_by_table = dict(tagged_columns.collect())
    return {
        table: columns_by_table[table.full_name]
        for table in tables
        if table.full_name in columns_by_table
    }


def erase_from_tables(
    tables: Mapping[GovernedTable, Table],
    identifiers: Mapping[GovernedTable, Sequence[str]],
    subjects: DataFrame,
) -> dict[GovernedTable, DeletionResult]:
    """Delete the data subjects' rows from each table, matching on string identifier columns."""

    def erase_from_table(table: GovernedTable, target: Table) -> DeletionResult:
        dtypes = dict(target.read().dtypes)
        columns = [
            column for column in identifiers[table] if dtypes.get(column) == "string"
        ]
        return privacy.erase_subjects(target, columns, subjects)

    tasks = [partial(erase_from_table, *item) for item in tables.items()]
    return dict(zip(tables, run_concurrently(subjects.sparkSession, *tasks)))


def gdpr_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table- and column-level privacy tags of all opted-in tables."""
    lake = Lake.scratch(spark, "privacy_tags")
    sync_privacy_tags(read_dataset(spark, data_dir, "catalog_tables"), lake)
    return lake.read("privacy_policy")


def gdpr_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to opted-in tables and report the deleted row counts."""
    lake = Lake.scratch(spark, "erasure")
    tables = [governed.EVENTS, governed.USERS, governed.LEGACY_ORDERS, governed.ORDERS]
    subjects, identifiers = run_concurrently(
        spark,
        partial(register_subjects, read_dataset(spark, data_dir, "raw_users"), lake),
        partial(
            identifier_columns, read_dataset(spark, data_dir, "catalog_tables"), tables
        ),
    )
    targets = governed.copy_datasets_to_lake(lake, data_dir, list(identifiers))
    results = erase_from_tables(targets, identifiers, subjects)

    def build_report_row(table: GovernedTable) -> tuple:
        if table in results:
            retained_count, deleted_count = results[table]
        else:
            retained_count = read_dataset(spark, data_dir, table.table_name).count()
            deleted_count = 0
        return (
            table.table_name,
            table in results,
            retained_count + deleted_count,
            deleted_count,
            retained_count,
        )

    schema = """table_name string, opted_in boolean, rows_before bigint, rows_erased bigint,
        rows_after bigint"""
    return create_local_dataframe(spark, map(build_report_row, tables), schema)


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with email addresses, phone numbers and card numbers redacted."""
    documents = ensure_parallelism(read_dataset(spark, data_dir, "documents"))
    return privacy.redact(documents, "text").withColumnRenamed("text", "redacted_text")
