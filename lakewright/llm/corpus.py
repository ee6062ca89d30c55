"""Corpus table readers, and helpers that add result columns to documents with arbitrary columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from lakewright.execution import materialize
from lakewright.session import configure
from lakewright.sources.datasets import dataset_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

# About 64 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Fields = Callable[[Column], dict[str, Column]]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    reader = configure(spark).read.schema(DOCUMENT_SCHEMA)
    return reader.parquet(dataset_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return (
        configure(spark)
        .read.schema(LABEL_SCHEMA)
        .parquet(dataset_path(data_dir, "labels"))
    )


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but Spark deletes upstream shuffle files once ``df`` is stored."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A plan captures this setting on creation, so select("*") builds a new one.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def document_key() -> Column:
    """Return the join and sort key: ``doc_id``, plus a text hash to disambiguate duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("id"), F.hash("text").alias("variant")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc, text)`` from the rows whose id and text are both non-null."""
    is_valid = col("doc_id").isNotNull() & col("text").isNotNull()
    return docs.filter(is_valid).select(document_key().alias("doc"), "text")


def prefilter_texts(texts: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop texts whose ``doc.id`` is not in ``doc_keys``, so a later join need not shuffle them.

    The ids are counted and broadcast only if there are at most ``MAX_BROADCAST_IDS``; otherwise
    filtering is left to the later join.
    """
    ids = doc_keys.select(col("doc.id").alias("wanted_id")).distinct()
    if ids.count() > MAX_BROADCAST_IDS:
        return texts
    return texts.join(broadcast(ids), col("doc.id") == col("wanted_id"), "left_semi")


def with_result_fields(
    docs: DataFrame, result: Column, fields: Fields | None = None
) -> DataFrame:
    """Add the fields of the struct ``result``, or the columns that ``fields`` derives from it."""
    temp_col = _unused_column_name(docs)
    df = docs.withColumn(temp_col, result)
    if fields is None:
        columns = {
            field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
        }
    else:
        columns = fields(col(temp_col))
    return df.withColumns(columns).drop(temp_col)


def join_result_fields(
    docs: DataFrame,
    lookup: DataFrame,
    build_result: Callable[[Column], Column],
    fields: Fields | None = None,
) -> DataFrame:
    """Left join ``lookup`` on the document key, then add columns as ``with_result_fields`` does.

    ``lookup`` must have at most one row per ``doc``. ``build_result`` receives that row as a
    struct, or null if there is no match.
    """
    temp_col = _unused_column_name(docs)
    lookup_row = col(temp_col)
    lookup_structs = lookup.select(struct(*lookup.columns).alias(temp_col))
    joined = docs.join(
        lookup_structs, document_key().eqNullSafe(lookup_row["doc"]), "left"
    )
    return with_result_fields(joined, build_result(lookup_row), fields).drop(temp_col)


def _unused_column_name(docs: DataFrame) -> str:
    existing_names = {column.lower() for column in docs.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name
