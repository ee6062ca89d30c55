"""Jobs that consume, validate, transform and publish records on event topics."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline_outer,
    lit,
    lower,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.logic import holds
from lakewright.functions.strict_json import Json, document, with_parsed_document
from lakewright.lake import Lake
from lakewright.operators.lookups import join_lookup
from lakewright.sources.datasets import read_dataset, stream_dataset
from lakewright.sources.topics import (
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    TopicFolder,
    Topics,
    rejects_of,
)
from lakewright.streaming import events as payloads
from lakewright.streaming.replay import replay
from lakewright.streaming.runner import run_stream
from lakewright.streaming.sinks import (
    BatchTable,
    create_append_sink,
    create_multi_table_sink,
)

EVENT_COLUMNS = (
    *POSITION_COLUMNS,
    "event_type",
    "user_id",
    "session_id",
    "event_time",
    "record_ts",
)
USER_TOPIC_PARTITIONS = 12


def _select_valid_records(columns: Sequence[str], decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull()).select(*columns)


def validate_events(
    records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Validate records and route them, unchanged, to ``valid_records`` or ``rejected_records``."""
    outputs = {
        "valid_records": partial(_select_valid_records, RECORD_COLUMNS),
        "rejected_records": rejects_of,
    }
    writer = create_multi_table_sink(payloads.decode_events(records), lake, outputs)
    return run_stream(writer, lake, "valid_records", interval)


def relay_events(
    records: DataFrame,
    lake: Lake,
    horizon: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write parsed events to ``relayed_events`` and raw rejected records to ``unrelayed_records``.

    Writes are exactly-once: a batch is committed only after both tables are written, and a retried
    batch overwrites its own output. ``horizon`` bounds the deduplication window.
    """
    outputs = {
        "relayed_events": partial(_select_valid_records, EVENT_COLUMNS),
        "unrelayed_records": rejects_of,
    }
    decoded = payloads.decode_events(payloads.deduplicate_records(records, horizon))
    return run_stream(
        create_multi_table_sink(decoded, lake, outputs),
        lake,
        "relayed_events",
        interval,
    )


def rekey_by_user(
    records: DataFrame,
    topics: Topics,
    lake: Lake,
    num_partitions: int = USER_TOPIC_PARTITIONS,
    partition_rule: Callable[[Column, int], Column] = payloads.hash_partition,
    interval: str | None = None,
) -> StreamingQuery:
    """Rekey events by user and publish them to 'events_by_user' to reduce partition skew.

    ``partition_rule`` maps the new key and the number of partitions to a partition number.
    """
    fields = {name: document()[name].string() for name in ("user_id", "event_type")}
    events = (
        with_parsed_document(records, "record_value")
        .withColumns(fields)
        .dropna(subset=list(fields))
    )
    key = payloads.record_key(["user_id"])
    rekeyed = events.select(
        lit("events_by_user").alias("topic"),
        key,
        payloads.record_value(list(fields)),
        partition_rule(key, num_partitions).cast("int").alias("partition_no"),
        col("partition_no").alias("source_partition"),
        col("record_offset").alias("source_offset"),
    )
    return run_stream(topics.writer(rekeyed), lake, "events_by_user", interval)


def publish_events(
    events: DataFrame, topics: Topics, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Produce events to 'user-events' by user, and to 'session-events' by user and session.

    Events without a user, a type or a time are not sent; each batch's progress counts them.
    """
    has_user_and_type = (col("user_id") != "") & (col("event_type") != "")
    is_valid = holds(has_user_and_type) & col("created_at").isNotNull()

    def build_route(topic: str, key_columns: list[str]) -> Column:
        return struct(lit(topic).alias("topic"), payloads.record_key(key_columns))

    routes = array(
        build_route("user-events", ["user_id"]),
        when(
            col("session_id").isNotNull(),
            build_route("session-events", ["user_id", "session_id"]),
        ),
    )
    value = payloads.record_value(
        [
            "event_id",
            "event_type",
            "user_id",
            "session_id",
            col("created_at").alias("timestamp"),
        ]
    )
    records = (
        events.observe("validation", count_if(~is_valid).alias("rejected_rows"))
        .filter(is_valid)
        .select(value, array_compact(routes).alias("routes"))
        .select(inline_outer("routes"), "record_value")
    )
    return run_stream(topics.writer(records), lake, "published_events", interval)


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's payload and return its status and any rejection reason."""
    lake = Lake.scratch(spark, "validate_events")
    validate_events(stream_dataset(spark, data_dir, "topic_records"), lake)
    valid = lake.read("valid_records")
    rejected = lake.read("rejected_records")
    results = valid.unionByName(rejected, allowMissingColumns=True)
    return results.select(
        *POSITION_COLUMNS, col("reason").isNull().alias("is_valid"), "reason"
    )


def stream_exactly_once_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay topic records to a typed table, restarting the query after every micro-batch."""
    lake = Lake.scratch(spark, "relay_events")
    replay(
        read_dataset(spark, data_dir, "topic_records"), "record_ts", lake, relay_events
    )
    return lake.read("relayed_events").select(*EVENT_COLUMNS)


def stream_rekey_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey events from country to user and return the output topic's records."""
    lake = Lake.scratch(spark, "rekey_events")
    topics = TopicFolder(lake.folder("topics"))
    records = stream_dataset(spark, data_dir, "topic_records")
    rekey_by_user(records.filter(col("topic") == "events_by_country"), topics, lake)
    published = topics.read(
        spark,
        value_schema="user_id string, event_type string",
        more_columns=[
            "partition_no int",
            "source_partition int",
            "source_offset bigint",
        ],
    )
    return published.select(
        "source_partition",
        "source_offset",
        "topic",
        "record_key",
        "value.*",
        col("partition_no").alias("target_partition"),
    )


def stream_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events to the user and session topics and return the records from both."""
    lake = Lake.scratch(spark, "publish_events")
    topics = TopicFolder(lake.folder("topics"))
    publish_events(stream_dataset(spark, data_dir, "raw_user_events"), topics, lake)
    published = topics.read(
        spark, "event_id bigint, event_type string, timestamp timestamp"
    )
    records = published.select("topic", "record_key", "value.*")
    return records.withColumnRenamed("timestamp", "event_time")


def stream_flatten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode streamed events into one row per trimmed, lowercased tag."""
    lake = Lake.scratch(spark, "event_tags")
    records = stream_dataset(spark, data_dir, "topic_records")
    tags = (
        with_parsed_document(records, "record_value")
        .select(
            *POSITION_COLUMNS,
            document()["user_id"].string().alias("user_id"),
            posexplode(document()["tags"].elements()).alias("tag_pos", "tag"),
        )
        .withColumn("tag", lower(trim(Json(col("tag")).string())))
        .filter(col("user_id").isNotNull() & (col("tag") != ""))
    )
    run_stream(create_append_sink(tags, lake, "event_tags"), lake, "event_tags")
    return BatchTable(lake, "event_tags").read()


def stream_catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich purchases with product catalog attributes using a stream-static join."""
    lake = Lake.scratch(spark, "purchases")
    events = stream_dataset(spark, data_dir, "raw_user_events")
    purchase_events = events.filter(col("event_type") == "purchase")
    purchases = with_parsed_document(purchase_events, "properties").select(
        "event_id", "amount", document()["sku"].string().alias("sku")
    )
    products = read_dataset(spark, data_dir, "product_catalog").select(
        "sku", "product_name", "unit", "active", lit(True).alias("matched")
    )
    enriched = join_lookup(purchases, products, ["sku"]).fillna({"matched": False})
    run_stream(create_append_sink(enriched, lake, "purchases"), lake, "purchases")
    return BatchTable(lake, "purchases").read()


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive payload versions and flag breaking changes."""
    return payloads.detect_schema_drift(read_dataset(spark, data_dir, "topic_records"))
