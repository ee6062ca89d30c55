"""Run streaming queries with checkpoints stored in the lake."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewright.lake import Lake

STATE_SETTINGS = {
    # Merge sessions within each partition to reduce shuffle volume for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    writer: DataStreamWriter, lake: Lake, name: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` if one exists.

    Without a ``trigger_interval``, block until all available data is processed. With one, such as
    '1 minute', return immediately and trigger a micro-batch at that interval until stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", lake.folder(f"checkpoints/{name}"))
    with _stream_defaults(lake.spark):
        query = writer.trigger(**trigger).start()
    if trigger_interval is None:
        query.awaitTermination()
    return query


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    partition_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    defaults = {**STATE_SETTINGS, **partition_conf}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
