"""Change data capture for the shop database: landing, decoding, replication and monitoring."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, floor, lit
from pyspark.sql.streaming import StreamingQuery

from lakewright.execution import (
    cached,
    create_local_dataframe,
    materialize,
    run_concurrently,
    ensure_parallelism,
)
from lakewright.functions.money import AMOUNT_TYPE
from lakewright.functions.times import from_epoch
from lakewright.lake import Lake
from lakewright.operators import cdc, replicas
from lakewright.operators.incremental import (
    evolve_schema,
    open_bucketed_table,
    upsert_latest,
    with_key_bucket,
)
from lakewright.operators.keyed import union_all
from lakewright.operators.snapshots import SNAPSHOT_DATE, build_snapshot_range
from lakewright.sources.datasets import read_dataset, stream_dataset
from lakewright.sources.files import JSON_OPTIONS, read_files
from lakewright.sources.naming import safe_name
from lakewright.sources.tables import Table
from lakewright.sources.topics import POSITION_COLUMNS, rejects_of
from lakewright.streaming.events import deduplicate_records
from lakewright.streaming.replay import replay
from lakewright.streaming.runner import run_stream
from lakewright.streaming.sinks import BatchTable

TOPIC_PREFIX = "shop"
SCHEMAS = ("public",)
TABLES = ("payments", "refunds")
ROW_COLUMNS = {
    "id": "bigint",
    "user_id": "string",
    "status": "string",
    "amount": AMOUNT_TYPE,
}
TIMED_ROW_COLUMNS = {**ROW_COLUMNS, "updated_at": "timestamp"}

RECORDS_PER_FILE = 1000
FLUSH_INTERVAL = "10 minutes"

# Consecutive offsets per write task within a partition, so high-volume days span multiple tasks.
OFFSETS_PER_TASK = 100_000

# Consecutive IDs share a replica partition, so changes to recent rows rewrite few partitions.
IDS_PER_RANGE = 1_000_000
REPLICA_BUCKETS = 4096
_TOPIC_PROPERTY = "lakewright.topic"


def land_changes(
    records: DataFrame,
    lake: Lake,
    prefix: str = TOPIC_PREFIX,
    dedup_window: timedelta | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Deduplicate a database's raw CDC records and stream them to the lake's ``changes`` folder.

    Output is partitioned by topic, year, month and day. Tombstones (null values) are dropped.
    ``dedup_window`` limits how long records are tracked for deduplication.
    """
    partition_formats = {"year": "yyyy", "month": "MM", "day": "dd"}
    filtered_records = cdc.of_database(records, prefix).dropna(subset=["record_value"])
    partitioned_records = (
        deduplicate_records(filtered_records, dedup_window)
        .withColumns(
            {
                name: date_format("record_ts", fmt)
                for name, fmt in partition_formats.items()
            }
        )
        .repartition(
            "topic", *partition_formats, floor(col("record_offset") / OFFSETS_PER_TASK)
        )
    )
    writer = (
        partitioned_records.writeStream.format("json")
        .partitionBy("topic", *partition_formats)
        .options(
            path=lake.folder("changes"),
            maxRecordsPerFile=RECORDS_PER_FILE,
            **JSON_OPTIONS,
        )
    )
    return run_stream(writer, lake, "changes", FLUSH_INTERVAL if continuous else None)


def decode_tables(
    records: DataFrame,
    lake: Lake,
    prefix: str = TOPIC_PREFIX,
    schemas: Sequence[str] = SCHEMAS,
    tables: Sequence[str] = TABLES,
    columns: Mapping[str, str] = ROW_COLUMNS,
) -> DataFrame:
    """Return typed changes for the given tables and write rejects to ``change_quarantine``."""
    table_records = ensure_parallelism(cdc.route(records, prefix, schemas, tables))
    decoded = materialize(cdc.decode(table_records, columns, ["id"]).distinct())
    lake.save("change_quarantine", rejects_of(decoded))
    return cdc.changes_of(decoded)


def replicate_table(
    records: DataFrame,
    lake: Lake,
    columns: Mapping[str, str] = ROW_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a single table's CDC stream into the lake's ``replica`` table.

    Deletes are retained as tombstones so that a redelivered older change cannot restore a deleted
    row; :func:`read_replica` filters them out. Rejected records go to ``replica_quarantine``. Any
    ``columns`` missing from the replica are added to its schema.
    """
    replica = _get_replica_table(lake, "replica")
    quarantine = BatchTable(lake, "replica_quarantine")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            changes = cdc.changes_of(batch).select(*columns, "op", *cdc.LOG_ORDER)
            run_concurrently(
                lake.spark,
                partial(_merge_changes, replica, changes),
                partial(quarantine.write, rejects_of(batch), batch_id),
            )

    writer = cdc.decode(records, columns, ["id"]).writeStream.foreachBatch(
        process_batch
    )
    return run_stream(writer, lake, "replica", interval)


def read_replica(lake: Lake) -> DataFrame:
    """Return the replica's current rows, excluding tombstones."""
    return cdc.live_rows(lake.read("replica"))


def replicate_topics(
    records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Merge a CDC stream into one replica per topic, using the schema declared in the records.

    New columns are added without rewriting the replica, and columns whose type changes are
    widened. Rejected records go to ``topic_quarantine``.
    """
    quarantine = BatchTable(lake, "topic_quarantine")

    def merge_topic(
        changes: DataFrame, topic: str, type_widths: Mapping[str, int]
    ) -> None:
        replica = _get_replica_table(
            lake, f"replica_{safe_name(topic)}", {_TOPIC_PROPERTY: topic}
        )
        topic_changes = changes.filter(col("topic") == topic)
        _merge_changes(
            replica,
            replicas.to_typed_rows(
                topic_changes, replicas.widen_schema(replica, type_widths)
            ),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            changes = cdc.changes_of(batch)
            topic_types = replicas.get_widest_declared_types(changes).items()
            run_concurrently(
                lake.spark,
                *(
                    partial(merge_topic, changes, topic, type_widths)
                    for topic, type_widths in topic_types
                ),
                partial(quarantine.write, rejects_of(batch), batch_id),
            )

    decoded = cdc.decode(replicas.add_cells(records), {"id": "bigint"}, ["id"])
    return run_stream(
        decoded.writeStream.foreachBatch(process_batch),
        lake,
        "topic_replicas",
        interval,
    )


def read_topic_replicas(lake: Lake) -> dict[str, DataFrame]:
    """Return the replicas from :func:`replicate_topics`, keyed by topic, including tombstones."""
    names = [
        table.name
        for table in lake.spark.catalog.listTables(lake.database, "replica_*")
    ]
    tables = [Table(lake.spark, lake.qualified(name)) for name in names]
    tables_by_topic = {
        table.properties().get(_TOPIC_PROPERTY): table for table in tables
    }
    return {topic: table.read() for topic, table in tables_by_topic.items() if topic}


def write_row_history(changes: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite ``row_history`` with the row versions from a full change log and return them."""
    versions = cdc.row_versions(changes.drop("record_ts"), ["topic", "id"])
    return lake.save(
        "row_history", versions, partition_by=["topic"], sort_by=["valid_from_lsn"]
    )


def read_table_as_of(lake: Lake, topic: str, lsn: int) -> DataFrame:
    """Read a source table's state as of the given LSN from ``row_history``."""
    return cdc.versions_at(lake.read("row_history").filter(col("topic") == topic), lsn)


def _get_replica_table(
    lake: Lake, name: str, properties: Mapping[str, str] | None = None
) -> Table:
    fixed_properties = {
        "lakewright.ids_per_range": str(IDS_PER_RANGE),
        **(properties or {}),
    }
    return open_bucketed_table(lake, name, REPLICA_BUCKETS, fixed=fixed_properties)


def _merge_changes(replica: Table, changes: DataFrame) -> None:
    bucketed = with_key_bucket(changes, [floor(col("id") / IDS_PER_RANGE)], replica)
    batch = evolve_schema(replica, bucketed, "append_new_columns")
    upsert_latest(replica, batch, ["id"], cdc.LOG_ORDER)


def _read_changes(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    columns: Mapping[str, str] = ROW_COLUMNS,
    with_before: bool = False,
) -> DataFrame:
    records = cdc.route(
        read_dataset(spark, data_dir, "cdc_records"), TOPIC_PREFIX, SCHEMAS, tables
    )
    return cdc.changes_of(
        cdc.decode(ensure_parallelism(records), columns, ["id"], with_before)
    )


def _read_shop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        cdc.of_database(read_dataset(spark, data_dir, "cdc_records"), TOPIC_PREFIX)
    )


def cdc_lake_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's CDC topics to JSON partitioned by topic and date, and read them back."""
    lake = Lake.scratch(spark, "cdc_landing")
    land_changes(stream_dataset(spark, data_dir, "cdc_records"), lake)
    schema = """partition_no int, record_offset bigint, record_value string,
        topic string, year int, month int, day int"""
    raw_records = read_files(spark, lake.folder("changes"), schema, "json")
    return raw_records.select(*POSITION_COLUMNS, "record_value", "year", "month", "day")


def cdc_decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode payment and refund records into typed changes, quarantining invalid records."""
    columns = TIMED_ROW_COLUMNS
    records = read_dataset(spark, data_dir, "cdc_records")
    changes = decode_tables(records, Lake.scratch(spark, "cdc_decode"), columns=columns)
    changed_at = from_epoch(col("changed_ms"), micros_per_unit=1000).alias("changed_at")
    return changes.select(*POSITION_COLUMNS, "op", "lsn", changed_at, *columns)


def cdc_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of payments and refunds as of the start of April 2025 (UTC)."""
    changes = _read_changes(spark, data_dir, TABLES)
    state = cdc.state_as_of(
        changes, ["topic", "id"], before=datetime(2025, 4, 1, tzinfo=UTC)
    )
    return state.select("topic", "id", "lsn", "user_id", "status", "amount")


def cdc_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payment changes into a replica in micro-batches and return its final rows."""
    lake = Lake.scratch(spark, "cdc_replica")
    records = read_dataset(spark, data_dir, "cdc_records")
    payments = cdc.route(records, TOPIC_PREFIX, SCHEMAS, ["payments"])
    replay(payments, "record_ts", lake, replicate_table)
    return read_replica(lake).select("id", "lsn", "user_id", "status", "amount")


def cdc_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return end-of-day snapshots of the payments table for April 2025."""
    changes = _read_changes(spark, data_dir, ["payments"])
    changes = changes.select(
        "id", *cdc.LOG_ORDER, "changed_ms", "op", "status", "amount"
    )
    daily_states = build_snapshot_range(
        changes,
        ["id"],
        cdc.LOG_ORDER,
        cdc.changed_on(),
        date(2025, 4, 1),
        date(2025, 4, 30),
    )
    snapshots = cdc.live_rows(daily_states).select(
        SNAPSHOT_DATE, "id", "status", "amount"
    )
    lake = Lake.scratch(spark, "cdc_snapshots")
    return lake.save("payment_snapshots", snapshots, partition_by=[SNAPSHOT_DATE])


def cdc_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop tables' schema history: added columns, type changes and dropped columns."""
    return cdc.schema_history(_read_shop_records(spark, data_dir))


def cdc_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median, p95 and maximum capture lag for each shop topic."""
    return cdc.replication_lag(_read_shop_records(spark, data_dir))


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each payment and refund with its LSN validity range."""
    changes = _read_changes(spark, data_dir, TABLES, TIMED_ROW_COLUMNS)
    history = write_row_history(changes, Lake.scratch(spark, "cdc_history"))
    leading_columns = ("topic", "id", "version_no", "op")
    return history.select(*leading_columns, *history.drop(*leading_columns).columns)


def cdc_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect log gaps by finding changes inconsistent with the previous change to the same row."""
    changes = _read_changes(
        spark, data_dir, TABLES, TIMED_ROW_COLUMNS, with_before=True
    )
    compare_columns = [name for name in TIMED_ROW_COLUMNS if name != "id"]
    return cdc.log_gaps(changes, ["topic", "id"], compare_columns).select(
        "topic",
        "id",
        "lsn",
        "op",
        from_epoch(col("changed_ms"), micros_per_unit=1000).alias("changed_at"),
        "finding",
        col("previous.lsn").alias("previous_lsn"),
        col("previous.op").alias("previous_op"),
    )


def cdc_evolving_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay changes into replicas with schema evolution and return the unpivoted rows."""
    lake = Lake.scratch(spark, "cdc_replicas")
    records = cdc.route(
        read_dataset(spark, data_dir, "cdc_records"), TOPIC_PREFIX, SCHEMAS, TABLES
    )
    replay(records, "record_ts", lake, replicate_topics)
    schema = """topic string, id bigint, column_name string, lsn bigint, column_type string,
        column_value string"""
    topic_replicas = read_topic_replicas(lake).items()
    unpivoted_dfs = (
        replicas.unpivot_replica(df).withColumn("topic", lit(topic))
        for topic, df in topic_replicas
    )
    return union_all([create_local_dataframe(spark, [], schema), *unpivoted_dfs])
