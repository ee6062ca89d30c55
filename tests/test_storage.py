"""Tests for file formats, layouts and storage audits."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, sha2, spark_partition_id, when

from lakewright.operators import inventory, layout
from lakewright.plans.storage import audits, formats, layouts, zones
from lakewright.plans.storage import sql as expected
from lakewright.plans.storage.live_catalog import audit_catalogs
from lakewright.sources import files
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    list_data_files,
    read_dataset_rows,
    random_texts,
    run_sql,
    to_tuples,
)

SPECIAL_STRINGS = [
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "NULL",
    "\\N",
    "#",
    "ü",
    "😀",
    "\0",
]


def test_archives_round_trip_special_characters(spark, own_data):
    notes = [None, *random_texts(SPECIAL_STRINGS, longest=4)]
    input_dir = own_data(
        legacy_orders=[dict(status=note, clerk_note=note) for note in notes]
    )
    restored = formats.gzip_text_archive(spark, input_dir).toArrow()
    assert_same_rows(restored, run_sql(expected.RESTORED_ARCHIVES_SQL, input_dir))


def test_archive_is_split_into_files_and_never_overwrites_directory(spark, lake):
    df = spark.range(25, numPartitions=1)
    files.write_archive(df, lake.folder("archive"), "csv", rows_per_file=10)
    archive_files = list_data_files(lake.folder("archive"))
    assert [file.suffix for file in archive_files] == [".gz"] * 3
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_archive(df, lake.folder("archive"), "csv")
    assert list_data_files(lake.folder("archive")) == archive_files


def test_malformed_csv_values_become_null_and_files_are_sorted(lake, tmp_path):
    (tmp_path / "export.csv").write_text(
        "order_id,customer_ref,region,category,product_id,status,order_amount,item_count,"
        "discount_pct,order_time,clerk_note\n"
        '1,,,,9,,lots,2,,2025-01-01 00:00:00,"a,""b""\nc"\n'
        "x,,,,3,,1.5,,,2025-01-09 00:00:00,NULL\n"
        "3,,,,3,,,,,2025-01-02 00:00:00,\n"
        "4,,,,,,,,,01/02/2025, \n"
    )
    curated = zones.curate_order_exports(str(tmp_path), lake)
    assert_rows(
        curated.select("order_id", "order_amount", "clerk_note", "month"),
        [
            (1, None, 'a,"b"\nc', 1),
            (None, 1.5, "NULL", 1),
            (3, None, None, 1),
            (4, None, " ", None),
        ],
    )
    (january_file,) = list_data_files(
        lake.table_folder("curated_orders/year=2025/month=1")
    )
    assert pq.read_table(january_file)["order_id"].to_pylist() == [3, None, 1]


def test_zones_preserve_microseconds_and_quarantine_incomplete_events(lake, dataset):
    def event(event_id, user_id, micros):
        timestamp = at(f"2025-01-02 00:00:00.{micros:06}")
        return dict(
            event_id=event_id,
            user_id=user_id,
            created_at=timestamp,
            ingested_at=timestamp,
        )

    rows = [event(1, "a", 1), event(1, None, 2), event(2, "b", 2), event(2, None, 1)]
    for _ in range(2):
        zones.refresh_zones(dataset("raw_user_events", *rows), lake)
    assert_rows(
        lake.read("curated_daily_events"), [(date(2025, 1, 2), None, 1, 1, None)]
    )
    assert_rows(lake.read("incomplete_events").select("event_id"), [(2,)])


def test_regions_round_trip_as_partition_values(spark, own_data):
    regions = [
        None,
        "",
        " ",
        "007",
        "n/a",
        "N/A",
        "a%2Fb",
        "x=y",
        "Süd 😀",
        "null",
        "_hidden",
    ]
    input_dir = own_data(
        raw_user_events=[dict(event_id=1, region=region) for region in regions]
    )
    result = layouts.events_partitioned_write(spark, input_dir).toArrow()
    assert_same_rows(result, run_sql(expected.PARTITION_TOTALS_SQL, input_dir))


def test_file_count_is_based_on_estimated_size(spark, own_data):
    assert [
        layout.planned_files(num_rows) for num_rows in (0, 1_342_177, 1_342_178)
    ] == [1, 1, 2]
    rows = [dict(event_id=1, amount=Decimal("0.01"))] * 1000
    result = layouts.events_sized_write(
        spark, own_data(raw_user_events=[*rows, dict(event_id=2)])
    )
    assert_rows(result, [("estimated", 1, 1001, 10, 1), ("fixed", 10, 1001, 10, 10)])


def test_compaction_resizes_files_in_selected_partitions_and_preserves_rows(
    spark, lake
):
    part = when(col("id") < 100, col("id") % 2).otherwise(2).cast("int")
    df = (
        spark.range(8000)
        .select(sha2(col("id").cast("string"), 256), part)
        .toDF("v", "p")
    )
    table = lake.table("t", partition_by=["p"], rebalance=False)
    table.append(df.repartition(12))
    excluded_files = list_data_files(lake.table_folder("t/p=0"))

    target_bytes = 100_000
    layout.compact(table, col("p") > 0, target_bytes)
    assert_rows(table.read(), to_tuples(df))
    assert list_data_files(lake.table_folder("t/p=0")) == excluded_files
    assert len(list_data_files(lake.table_folder("t/p=1"))) == 1
    sizes = [
        file.stat().st_size for file in list_data_files(lake.table_folder("t/p=2"))
    ]
    assert len(sizes) > 1 and target_bytes <= np.mean(sizes) <= 2 * target_bytes

    compacted_files = list_data_files(lake.folder("tables"))
    layout.compact(table, col("p") > 0, target_bytes)
    assert list_data_files(lake.folder("tables")) == compacted_files


def assert_clustered(rows):
    """Assert no file is oversized and each column's per-file ranges are selective on average."""
    rows_by_file = defaultdict(list)
    for *values, file_no in rows:
        rows_by_file[file_no].append(values)
    assert set(rows_by_file) == set(range(16))
    assert max(map(len, rows_by_file.values())) <= len(rows) / 8
    for column in (0, 1):
        all_values = [row[column] for row in rows if row[column] is not None]
        rows_in_range = 0
        for file_rows in rows_by_file.values():
            if values := [row[column] for row in file_rows if row[column] is not None]:
                min_value, max_value = min(values), max(values)
                rows_in_range += sum(
                    min_value <= value <= max_value for value in all_values
                )
        assert rows_in_range / len(rows_by_file) <= 0.6 * len(rows)


def test_z_order_clusters_events_by_user_and_time(spark, data_dir):
    clustered = layouts.events_zorder_layout(spark, data_dir)
    events = read_dataset_rows(data_dir, "raw_user_events")
    expected_rows = [
        (row["event_id"], row["user_id"], row["created_at"]) for row in events
    ]
    assert_rows(clustered.drop("file_no"), expected_rows)
    assert_clustered(to_tuples(clustered.drop("event_id")))


def test_z_order_handles_skew_nulls_and_outliers(spark):
    row_id = col("id")
    name = when(row_id % 5 == 0, "8").when(row_id % 11 > 0, md5(row_id.cast("string")))
    size = when(row_id % 7 > 0, F.pow(1.001, row_id))
    df = spark.range(20_000).select(name.alias("name"), size.alias("size"))
    clustered = layout.z_order(df, df.columns, 16)
    assert_clustered(to_tuples(clustered.withColumn("file_no", spark_partition_id())))


@pytest.mark.parametrize(
    "job, sql",
    [
        (audits.table_storage_inventory, expected.TABLE_INVENTORY_SQL),
        (audits.audit_largest_tables, expected.LARGEST_TABLES_SQL),
        (audits.vacuum_candidates, expected.UNUSED_FILES_SQL),
        (audits.small_file_report, expected.SMALL_FILE_FOLDERS_SQL),
    ],
    ids=["inventory", "largest", "vacuum", "small files"],
)
def test_audits_handle_nested_shared_and_similar_paths(spark, own_data, job, sql):
    table_paths = ["a", "a/b", "a/b", "a/", "a_", "", "ü/%", "a/b/c", None]
    tables = [
        dict(
            table_id=index,
            catalog_name="c",
            schema_name="s",
            table_name="t",
            table_path=path,
        )
        for index, path in enumerate(table_paths)
    ]
    old_time = at("2025-01-01")
    retention_cutoff = at("2025-04-24")
    states = [
        (old_time, None),
        (old_time, None),
        (None, None),
        (None, retention_cutoff),
    ]
    listing = [
        dict(
            file_path=f"{prefix}{index}",
            size_bytes=1152 * index,
            modified_at=old_time,
            committed_at=committed_at,
            removed_at=removed_at,
        )
        for prefix in (
            "",
            "/",
            "a",
            "a/",
            "a//",
            "ab/",
            "a/b/c",
            "a/b/x/y/",
            "ü/%/",
            "A/",
        )
        for index, (committed_at, removed_at) in enumerate(states)
    ]
    input_dir = own_data(catalog_tables=tables, lake_files=listing)
    assert_same_rows(job(spark, input_dir).toArrow(), run_sql(sql, input_dir))


def test_audit_of_real_directory_reports_unreadable_tables(spark, lake, dataset):
    lake.save("t", spark.range(10, numPartitions=2))
    size = sum(file.stat().st_size for file in list_data_files(lake.table_folder("t")))
    entry = dict(table_id=1, catalog_name="c", schema_name="s", table_name="t")
    catalog = dataset(
        "catalog_tables",
        entry | {"table_path": "file:" + lake.table_folder("t").removeprefix("file:")},
        entry | {"table_id": 2, "table_name": "lost"},
    )
    largest = audits.audit_storage(
        catalog, files.list_files(spark, lake.folder("tables")), lake
    )
    assert_rows(
        largest.select("table_name", "size_bytes", "num_files"), [("t", size, 2)]
    )
    assert_rows(lake.read("unreadable_tables"), [(2, "c.s.lost")])


def test_first_matching_lifecycle_rule_takes_precedence(dataset):
    rules = [
        inventory.LifecycleRule("hold", "raw/legal/"),
        inventory.LifecycleRule(
            "age", "raw/", expire_after_days=10, archive_after_days=5
        ),
    ]
    days = {"raw/legal/a": 1, "raw/b": 1, "raw/c": 2, "raw/d": 7, "RAW/e": 1}
    rows = [
        dict(file_path=path, modified_at=at(f"2025-01-0{day}"))
        for path, day in days.items()
    ]
    actions = inventory.lifecycle_actions(
        dataset("lake_files", *rows), rules, date(2025, 1, 11)
    )
    assert to_tuples(actions.select("rule_id", "action")) == [
        ("hold", "keep"),
        ("age", "expire"),
        ("age", "archive"),
        ("age", "keep"),
        (None, "keep"),
    ]


def test_live_audit_measures_files_and_reports_read_failures(spark, lake, settings):
    settings({"spark.sql.catalog.broken": "no.such.Catalog"})
    lake.save(
        "large",
        spark.range(900).withColumn("part", col("id") % 3),
        partition_by=["part"],
    )
    lake.save("small", spark.range(1), file_format="json")
    spark.sql(f"CREATE VIEW {lake.qualified('a_view')} AS SELECT 1 AS id")
    spark.sql(
        f"CREATE TABLE {lake.qualified('lost')} (id int) USING orc LOCATION '{lake.root}/x'"
    )
    largest, unreadable = audit_catalogs(spark, [lake.database.upper()])
    size = sum(
        path.stat().st_size for path in list_data_files(lake.table_folder("large"))
    )
    assert_rows(
        largest.select(
            "size_rank", "table_name", "table_format", "partition_count", "size_bytes"
        ),
        [(1, "large", "parquet", 3, size), (2, "small", "json", 0, len('{"id":0}\n'))],
    )
    failed = unreadable.select("catalog_name", "table_name")
    assert_rows(failed, [("broken", None), ("spark_catalog", "lost")])
    assert audit_catalogs(spark, [lake.database], count=1).largest.count() == 1
