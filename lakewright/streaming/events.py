"""Validation, serialization and schema drift detection for event payloads.

All functions support both batch and streaming DataFrames, except :func:`detect_schema_drift`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    lag,
    lit,
    map_entries,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from lakewright.execution import materialize
from lakewright.functions.casts import parse_instant
from lakewright.functions.strict_json import (
    DOCUMENT_COLUMN,
    Json,
    document,
    is_malformed,
    with_parsed_document,
)
from lakewright.functions.text import null_if_empty
from lakewright.operators.keyed import first_per_key
from lakewright.sources.topics import POSITION_COLUMNS
from lakewright.streaming.windows import interval

_VALUE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def deduplicate_records(
    records: DataFrame, watermark_delay: timedelta | None = None
) -> DataFrame:
    """Deduplicate records by topic, partition and offset.

    By default, streaming state is unbounded, so late records are never lost. Setting
    ``watermark_delay`` bounds the state, but drops records that are older than the watermark.
    """
    if watermark_delay is None or not records.isStreaming:
        return records.dropDuplicates(list(POSITION_COLUMNS))
    watermarked_df = records.withWatermark("record_ts", interval(watermark_delay))
    return watermarked_df.dropDuplicatesWithinWatermark(list(POSITION_COLUMNS))


def decode_events(records: DataFrame) -> DataFrame:
    """Parse payloads into typed event columns and set a rejection ``reason`` on invalid records."""
    doc = document()
    string_fields = ("event_type", "user_id", "session_id")
    fields = {name: doc[name].string() for name in string_fields}
    fields["event_time"] = parse_instant(doc["timestamp"].string())
    reason = (
        when(is_malformed(), "malformed")
        .when(null_if_empty("event_type").isNull(), "bad_event_type")
        .when(null_if_empty("user_id").isNull(), "bad_user_id")
        .when(col("event_time").isNull(), "bad_timestamp")
    )
    parsed_df = with_parsed_document(records, "record_value").withColumns(fields)
    return parsed_df.withColumn("reason", reason).drop(DOCUMENT_COLUMN)


def record_key(parts: Sequence[Column | str]) -> Column:
    """Build a colon-delimited UTF-8 record key."""
    return concat_ws(":", *parts).cast("binary").alias("record_key")


def record_value(fields: Sequence[Column | str]) -> Column:
    """Serialize fields as UTF-8 JSON, with ISO 8601 UTC timestamps at microsecond precision."""
    return (
        to_json(struct(*fields), _VALUE_JSON_OPTIONS)
        .cast("binary")
        .alias("record_value")
    )


def hash_partition(key: Column, partitions: int) -> Column:
    """Hash keys evenly across partitions, co-locating equal keys (the default partitioner)."""
    return pmod(xxhash64(key), lit(partitions)).cast("int")


def detect_schema_drift(
    records: DataFrame,
    version_field: str = "schema_version",
    enum_field: str = "event_type",
) -> DataFrame:
    """Report payload changes between consecutive schema versions.

    Added fields and enum values are safe for consumers. Removals and type changes are ``breaking``.
    Each field is assigned its most frequent type, so a few bad records are not reported as drift.
    """
    profile_df = materialize(
        _profile_schema_versions(records, version_field, enum_field)
    )
    version_pairs_df = (
        profile_df.select(col("version").alias("to_version"))
        .distinct()
        .withColumn(
            "from_version", lag("to_version").over(Window.orderBy("to_version"))
        )
        .dropna()
        .withColumn("version", explode(array("from_version", "to_version")))
    )

    def get_json_type(version_column: str) -> Column:
        return F.max(when(col("version") == col(version_column), col("json_type")))

    old_type = col("old")
    new_type = col("new")
    is_field = col("kind") == "field"
    changes_df = (
        profile_df.join(version_pairs_df, "version")
        .groupBy("from_version", "to_version", "kind", "subject")
        .agg(
            get_json_type("from_version").alias("old"),
            get_json_type("to_version").alias("new"),
        )
        .filter(~old_type.eqNullSafe(new_type))
    )
    change_kind = (
        when(old_type.isNull(), concat("kind", lit("_added")))
        .when(new_type.isNull(), concat("kind", lit("_removed")))
        .otherwise("type_changed")
    )
    return changes_df.select(
        "from_version",
        "to_version",
        change_kind.alias("change_kind"),
        "subject",
        when(is_field, old_type).alias("old_type"),
        when(is_field, new_type).alias("new_type"),
        old_type.isNotNull().alias("breaking"),
    )


def _profile_schema_versions(
    records: DataFrame, version_field: str, enum_field: str
) -> DataFrame:
    """Return one row per field and enum value in each version, with its most frequent type."""

    def build_entry(kind: str, subject: Column, json_type: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            subject.alias("subject"),
            json_type.alias("json_type"),
        )

    doc = document()
    field_entries = transform(
        map_entries(doc.members()),
        lambda field: build_entry("field", field.key, Json(field.value).type_name()),
    )
    enum_entry = build_entry(
        "value", null_if_empty(doc[enum_field].string()), lit("string")
    )
    type_counts_df = (
        with_parsed_document(
            records.select(*POSITION_COLUMNS, "record_value").distinct(), "record_value"
        )
        .withColumn("version", doc[version_field].integer())
        .select("version", inline(array_append(field_entries, enum_entry)))
        .dropna()
        .groupBy("version", "kind", "subject", "json_type")
        .count()
    )
    return first_per_key(
        type_counts_df, ["version", "kind", "subject"], [desc("count"), "json_type"]
    )
