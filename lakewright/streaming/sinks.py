"""Idempotent sinks and state tables that stay correct when Spark retries a micro-batch."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewright.execution import cached
from lakewright.lake import Lake
from lakewright.operators.keyed import latest_per_key
from lakewright.streaming.runner import run_stream

BATCH_ID = "batch_id"

# Changelogs are compacted into a single partition at this interval, in batches.
FOLD_EVERY = 32


class BatchTable:
    """A table with one partition per micro-batch. A retried batch overwrites its own partition."""

    def __init__(self, lake: Lake, name: str):
        self._table = lake.table(name, partition_by=[BATCH_ID], rebalance=False)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's output to its partition."""
        self._table.overwrite_partitions(
            df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        )

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._table.read().drop(BATCH_ID)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the rows from all batches before ``batch_id``, or None for the first batch."""
        if batch_id == 0:
            return None
        return self._table.read().filter(col(BATCH_ID) < batch_id).drop(BATCH_ID)


class BatchChangelog(BatchTable):
    """A keyed changelog with periodic compaction. Each batch writes only the keys it changed.

    ``fold`` is the compaction function: it takes rows from multiple batches, including their
    ``batch_id``, and returns the rows to retain.
    """

    def __init__(self, lake: Lake, name: str, fold: Callable[[DataFrame], DataFrame]):
        super().__init__(lake, name)
        self._fold = fold

    def fold_before(self, batch_id: int) -> None:
        """Compact earlier batches when due. Call this in each batch before reading the log."""
        if batch_id and batch_id % FOLD_EVERY == 0:
            committed_partitions = self._table.partitions(col(BATCH_ID) < batch_id)
            compacted_df = self._fold(self._table.read_partitions(committed_partitions))
            previous_id = lit(batch_id - 1).cast("long")
            self._table.rewrite(
                compacted_df.withColumn(BATCH_ID, previous_id), committed_partitions
            )


class RunningAggregate(NamedTuple):
    """An update-mode streaming aggregation whose ``results`` have one row per ``keys``.

    Each batch logs only the rows it updated. The latest entry for a key is its current value.
    """

    name: str
    results: DataFrame
    keys: Sequence[str]

    def run(self, lake: Lake, interval: str | None = None) -> StreamingQuery:
        """Process available input and log the updates, either once or at every ``interval``."""
        writer = self.results.writeStream.outputMode("update")
        changelog = BatchChangelog(
            lake, self.name, partial(latest_per_key, keys=self.keys, version=[BATCH_ID])
        )

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            changelog.fold_before(batch_id)
            changelog.write(updates_df, batch_id)

        return run_stream(writer.foreachBatch(write_batch), lake, self.name, interval)

    def current(self, lake: Lake) -> DataFrame:
        """Return the latest result for each key."""
        return latest_per_key(lake.read(self.name), self.keys, [BATCH_ID]).drop(
            BATCH_ID
        )

    def catch_up(self, lake: Lake) -> DataFrame:
        """Process all available input and return the current results."""
        self.run(lake)
        return self.current(lake)


def create_append_sink(stream_df: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    """Create an append-only sink for rows that are final once emitted."""
    return stream_df.writeStream.foreachBatch(BatchTable(lake, name).write)


def create_multi_table_sink(
    stream_df: DataFrame,
    lake: Lake,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataStreamWriter:
    """Create a sink that caches each batch and writes each transform's output to its own table."""
    tables = {name: BatchTable(lake, name) for name in transforms}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, transform in transforms.items():
                tables[name].write(transform(batch_df), batch_id)

    return stream_df.writeStream.foreachBatch(write_batch)
